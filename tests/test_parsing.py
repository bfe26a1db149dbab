"""Validation of raw reading lines."""

import pytest
from pyspark.sql import functions as F

from helpers import lines_df
from tachyard.operators import readings as R

ACCEPTED = [
    ("car1,120,9.5E-4,1000", ("car1", 120, 9.5e-4, 1000)),
    ("car1,+120,1.0,1000,extra", ("car1", 120, 1.0, 1000)),
    ("car1,-5,1.0,1000", ("car1", -5, 1.0, 1000)),
    (",120,1.0,1000", ("", 120, 1.0, 1000)),
    ("car1,120, 1.5 ,1000", ("car1", 120, 1.5, 1000)),
    ("car1,120,\t1.5\n,1000", ("car1", 120, 1.5, 1000)),
    ("car1,120,NaN,1000", ("car1", 120, float("nan"), 1000)),
    ("car1,120,-Infinity,1000", ("car1", 120, float("-inf"), 1000)),
    ("car1,120,1.5f,1000", ("car1", 120, 1.5, 1000)),
    ("car1,120,.5,1000", ("car1", 120, 0.5, 1000)),
    ("car1,120,1.,1000", ("car1", 120, 1.0, 1000)),
    ("car1,0007,1.0,1000", ("car1", 7, 1.0, 1000)),
    ("car1,120,1.0,1000,,", ("car1", 120, 1.0, 1000)),
    ("car1,120,1,5,1709522481578", ("car1", 120, 1.0, 5)),
    ("car1,120,1.0,-2000", ("car1", 120, 1.0, -2000)),
    ("CAR1 ,120,1.0,1000", ("CAR1 ", 120, 1.0, 1000)),
    ("car1,2147483647,1.0,1000", ("car1", 2147483647, 1.0, 1000)),
    ("car1,1,1.0,253402214399999", ("car1", 1, 1.0, 253402214399999)),
    ("car1,1,1.0,-62135424000000", ("car1", 1, 1.0, -62135424000000)),
]

REJECTED = [
    (None, "null_line"),
    ("", "too_few_fields"),
    ("   ", "too_few_fields"),
    ("car1,120,1.0", "too_few_fields"),
    ("car1,120,1.0,", "too_few_fields"),
    ("car1,120,1.0,,,", "too_few_fields"),
    ("car1, 120,1.0,1000", "bad_speed"),
    ("car1,120.0,1.0,1000", "bad_speed"),
    ("car1,2147483648,1.0,1000", "bad_speed"),
    ('"a,b",120,1.0,1000', "bad_speed"),
    ("car1,n/a,1.0,1000", "bad_speed"),
    ("car1,120,oops,1000", "bad_acceleration"),
    ("car1,120,inf,1000", "bad_acceleration"),
    ("car1,120,,1000", "bad_acceleration"),
    ("car1,120,NaNd,1000", "bad_acceleration"),
    ("car1,120,1.0, 1000", "bad_time"),
    ("car1,120,1.0,1.709516e12", "bad_time"),
    ("car1,120,1.0,,x", "bad_time"),
    ("car1,120,1.0,99999999999999999999", "bad_time"),
]


def _norm(v):
    return "nan" if isinstance(v, float) and v != v else v


def test_accepted_lines(spark):
    df = lines_df(spark, [line for line, _ in ACCEPTED])
    rows = R.valid_readings(df).orderBy("msg_offset").collect()
    assert len(rows) == len(ACCEPTED)
    for row, (_, (car, speed, accel, ms)) in zip(rows, ACCEPTED):
        assert row.car_id == car and row.speed == speed
        assert _norm(row.acceleration) == _norm(accel)
    times = (R.valid_readings(df).orderBy("msg_offset")
             .select(F.unix_millis("event_time").alias("ms")).collect())
    assert [r.ms for r in times] == [m for _, (*_, m) in ACCEPTED]


def test_rejected_lines_and_reasons(spark):
    df = lines_df(spark, [line for line, _ in REJECTED])
    assert R.valid_readings(df).count() == 0
    got = {r.msg_offset: r.reason for r in R.reading_rejects(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(REJECTED)}


def test_valid_and_rejects_partition_every_record(spark):
    lines = [line for line, _ in ACCEPTED + REJECTED] * 2
    df = lines_df(spark, lines)
    assert R.valid_readings(df).count() + R.reading_rejects(df).count() == len(lines)
    counts = {r.reason: r.records for r in R.reject_reason_counts(df).collect()}
    assert sum(counts.values()) == 2 * len(REJECTED)
    assert "bad_time" in counts and counts["null_line"] == 2


def test_ingest_fails_on_first_invalid_line(spark):
    good = lines_df(spark, [line for line, _ in ACCEPTED])
    assert R.ingest_telemetry(good).count() == len(ACCEPTED)
    # the acceleration is unused downstream but must still be validated
    bad = lines_df(spark, ["car1,120,1.0,1000", "car1,120,oops,1000"])
    with pytest.raises(Exception, match="bad_acceleration"):
        R.ingest_telemetry(bad).select("car_id").collect()


def test_reading_dedup_keeps_one_copy_per_offset(spark):
    df = lines_df(spark, ["car1,1,1.0,1", "car1,1,1.0,1", None])
    copies = df.unionByName(df.where("msg_offset = 0"))
    out = R.reading_dedup(copies).orderBy("msg_offset").collect()
    assert [(r.msg_offset, r.line) for r in out] == [(0, "car1,1,1.0,1"), (1, "car1,1,1.0,1"), (2, None)]


def test_parse_readings_modes(spark):
    df = lines_df(spark, ["car1,120,1.0,1000", "car1,x,1.0,1000"])
    assert R.parse_readings(df, on_error="drop").columns == [
        "car_id", "speed", "acceleration", "event_time"]
    assert R.parse_readings(df, on_error="drop").count() == 1
    with pytest.raises(Exception, match="bad_speed"):
        R.parse_readings(df).collect()
    with pytest.raises(ValueError):
        R.parse_readings(df, on_error="skip")


def test_extreme_times_keep_windows_collectable(spark):
    df = lines_df(spark, ["car1,120,1.0,253402214399999", "car1,120,1.0,-62135424000000"])
    from tachyard.operators import windows as W
    assert len(W.reports(R.valid_readings(df)).collect()) == 5


def test_reading_dedup_is_one_row_per_key_on_odd_tables(spark, data_root):
    import os

    from tachyard.sources import tables

    lines = tables.reading_lines(spark, os.path.join(data_root, "odd"))
    out = R.reading_dedup(lines)
    assert out.groupBy("topic_partition", "msg_offset").count().where("count > 1").count() == 0
    assert out.count() == lines.select("topic_partition", "msg_offset").distinct().count()


def test_times_beyond_common_years_are_valid(spark):
    df = R.valid_readings(lines_df(spark, [
        "car1,1,1.0,253402300800000", "car1,1,1.0,-9223372036854775808"]))
    times = [r[0] for r in df.select(F.unix_millis("event_time").alias("ms")).orderBy("ms").collect()]
    assert times == [None, 253402300800000]
