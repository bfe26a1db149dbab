"""SQL over the registered views gives the same rows as the DataFrame jobs."""

import os

from tachyard.plans import dashboard, readings, sql_views


def test_sql_over_views(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    names = sql_views.register_views(spark, data_dir, prefix="t_")
    assert names[0] == "t_readings" and len(names) == len(sql_views.VIEW_NAMES)
    alerts = spark.sql("SELECT * FROM t_window_reports WHERE avg_speed > 100.0D")
    assert sorted(alerts.collect()) == sorted(readings.overspeed_alerts(spark, data_dir).collect())
    members = spark.sql(
        "SELECT a.* FROM t_alerts a LEFT SEMI JOIN t_fleet_roster f ON a.car_id = f.car_id")
    assert sorted(members.collect()) == sorted(dashboard.fleet_members(spark, data_dir).collect())
