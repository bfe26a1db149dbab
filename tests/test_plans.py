"""Physical plan shapes that the jobs rely on to scale."""

import contextlib
import io
import os

import pytest

from tachyard.sources import tables
from tachyard.plans import alerts, dashboard, lateness, readings


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_window_mean_is_partial_then_one_exchange(spark, data_dir):
    plan = plan_of(readings.overspeed_alerts(spark, data_dir))
    assert "partial_avg(speed" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" in plan
    # the scan reads only the raw line
    assert "ReadSchema: struct<line:string>" in plan


def test_filters_reach_the_scan_and_nothing_is_spread(spark, data_dir):
    plan = plan_of(tables.reading_lines(spark, data_dir).where("topic_partition = 3"))
    assert "EqualTo(topic_partition,3)" in plan[plan.index("PushedFilters"):]
    assert "Exchange" not in plan_of(readings.valid_readings(spark, data_dir))


def test_alert_payload_parsed_once(spark, data_dir):
    plan = plan_of(alerts.ingest_alerts(spark, data_dir))
    assert plan.count("parseJson") == 1
    assert "Generate inline" in plan


def test_per_vehicle_top_n_is_limited_before_the_shuffle(spark, data_dir):
    plan = plan_of(dashboard.recent_per_vehicle(spark, data_dir))
    partial = plan.index("WindowGroupLimit", plan.index("Exchange hashpartitioning(car_id"))
    assert "Partial" in plan[partial:plan.index("\n", partial)]


def test_fleet_top_n_is_take_ordered(spark, data_dir):
    assert "TakeOrderedAndProject(limit=100" in plan_of(dashboard.recent_history(spark, data_dir))


def test_latest_speed_combines_map_side_before_the_roster_join(spark, data_dir):
    plan = plan_of(dashboard.fleet_snapshot(spark, data_dir))
    assert "partial_max_by" in plan
    join = plan.index("Join")
    assert plan.index("partial_max_by") > join  # below the join in the printed tree


def test_lateness_sorts_only_within_ranges_of_arrival(spark, data_dir):
    plan = plan_of(lateness.late_data(spark, data_dir))
    assert "Exchange hashpartitioning(arrival_range" in plan
    # the only single-partition step is over the table with one row per range
    single = plan.index("Exchange SinglePartition")
    assert "max(event_ms" in plan[single:] and plan.count("Exchange SinglePartition") == 1


def test_trips_are_summed_up_before_they_are_ordered(spark, data_dir):
    plan = plan_of(readings.vehicle_trips(spark, data_dir))
    # the first aggregate of the readings is below every window function
    assert plan.index("partial_min(ms") > plan.rindex("Window [")
    assert "Exchange hashpartitioning(car_id" in plan and "SinglePartition" not in plan
