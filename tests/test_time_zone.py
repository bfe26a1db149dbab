"""Results do not depend on the session time zone."""

import os

import pytest

from compare import diff, duck_rows
from tachyard.plans import alerts, readings
from tachyard.plans import reference_sql as sql


@pytest.fixture
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job, query", [
    (readings.export_alerts, sql.EXPORT_ALERTS_SQL),
    (readings.overspeed_alerts, sql.OVERSPEED_ALERTS_SQL),
    (alerts.ingest_alerts, sql.INGEST_ALERTS_SQL),
    (alerts.speed_status, sql.SPEED_STATUS_SQL),
])
def test_same_rows_in_another_session_zone(other_zone, data_root, job, query):
    data_dir = os.path.join(data_root, "sf0.001")
    df = job(other_zone, data_dir)
    cols, expected = duck_rows(data_dir, query)
    extra, missing = diff(df.collect(), expected)
    assert not extra and not missing, (list(extra)[:2], list(missing)[:2])


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles", "Europe/Berlin"])
def test_time_text_round_trip_across_daylight_saving(spark, session_zone):
    import datetime as dt

    from pyspark.sql import functions as F

    from tachyard.functions.timetext import parse_local_text, to_local_text

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        # instants in the spring gap and autumn overlap of both zones
        millis = [1710039356000, 1730622600120, 1730626200000, 1711846800000,
                  1729990800500, 0, -4000, 253402214399999]
        df = spark.createDataFrame([(m,) for m in millis], "ms BIGINT").select(
            "ms", F.timestamp_millis("ms").alias("ts"))
        for zone in ("UTC", "Asia/Shanghai", "America/New_York"):
            out = df.select("ms", to_local_text(F.col("ts"), zone).alias("t")).select(
                "ms", "t", F.unix_millis(parse_local_text(F.col("t"), zone)).alias("back"))
            rows = out.collect()
            assert all(r.back == r.ms for r in rows if zone == "UTC" or r.ms > 0)
            if zone == "UTC":
                for r in rows:
                    want = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.ms)
                    text = want.strftime("%Y-%m-%d %H:%M:%S")
                    frac = f"{want.microsecond:06d}".rstrip("0") or "0"
                    assert r.t == f"{text}.{frac}"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
