"""Lateness decided record by record in arrival order."""

import datetime as dt
import os

from compare import diff, duck_rows
from helpers import BASE, at, lines_df, reading_lines
from tachyard.operators import readings as R
from tachyard.plans import lateness
from tachyard.plans import reference_sql as sql

# (vehicle, speed, ms offset) in arrival order: the closing-and-lateness case.
ARRIVALS = [("car1", 120, 0), ("car1", 110, 1000), ("car2", 50, 2999), ("car2", 50, 3000),
            ("car1", 130, 500), ("car2", 50, 7000), ("car1", 149, 600)]


def _readings(spark, triples, bucket_ms=700):
    broker = [BASE + dt.timedelta(milliseconds=bucket_ms * i) for i in range(len(triples))]
    return R.valid_readings(lines_df(spark, reading_lines(triples), broker=broker),
                            keep_broker_time=True)


def _key(r):
    return r.car_id, int((r.window_start - at(0)).total_seconds() * 1000)


def test_jobs_equal_reference_sql(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    for job, query in ((lateness.late_data, sql.LATE_DATA_SQL),
                       (lateness.arrival_order_alerts, sql.ARRIVAL_ORDER_ALERTS_SQL)):
        df = job(spark, data_dir)
        cols, expected = duck_rows(data_dir, query)
        assert df.columns == cols
        extra, missing = diff(df.collect(), expected)
        assert not extra and not missing
