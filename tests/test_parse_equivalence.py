"""The fast validity test agrees with the field-by-field classification."""

import random

from pyspark.sql import functions as F

from helpers import lines_df
from tachyard.functions.parsing import reading_fields, valid_line_fields

# Fragments that sit on the edges of the line rules (made up for the test).
FRAGMENTS = ["car1", "", " ", "\t", "\n", "\x00", ",", ",,", "+", "-", "0", "7", "120", "007",
             "2147483647", "2147483648", "-2147483648", "1.5", ".5", "1.", ".", "9.5E-4",
             "1e5", "1e", "E5", "NaN", "nan", "Infinity", "inf", "-Infinity", "+NaN", "1.5f",
             "2d", "1,5", "0x1p3", "１２", "oops", "1709526104705", "-2000",
             "9223372036854775807", "9223372036854775808", "1.709516e12", '"', "é"]


def _random_lines(seed: int, n: int):
    rnd = random.Random(seed)
    lines = []
    for _ in range(n):
        fields = ["".join(rnd.choice(FRAGMENTS) for _ in range(rnd.randint(0, 2)))
                  for _ in range(rnd.randint(1, 6))]
        lines.append(",".join(fields))
    return lines


IDS = ["car1", "", "CAR1 ", "车7", '"a', "car1\n"]
SPEEDS = ["120", "+120", "-5", "007", "2147483647", "2147483648", " 120", "120.0", "", "１２"]
ACCELS = ["1.5", " 1.5 ", "\t.5\n", "9.5E-4", "NaN", "-Infinity", "1.5f", "1.", "inf", "",
          "1e", "0x1p3"]
TIMES = ["1709526104705", "-2000", "+5", "5 ", "1.709516e12", "", "9223372036854775808",
         "253402214400000", "1000\n"]


def _shaped_lines(seed: int, n: int):
    rnd = random.Random(seed)
    lines = []
    for _ in range(n):
        fields = [rnd.choice(IDS), rnd.choice(SPEEDS), rnd.choice(ACCELS), rnd.choice(TIMES)]
        fields += rnd.choice([[], [""], ["", ""], ["diag=x"], ["", "x"]])
        lines.append(",".join(fields))
    return lines


def test_fast_path_equals_classification(spark):
    df = lines_df(spark, _random_lines(17, 20000) + _shaped_lines(19, 20000) + [None])
    valid, fast = valid_line_fields(F.col("line"))
    slow = reading_fields(F.col("line"))
    checked = df.select(
        "line", valid.alias("fast_ok"), slow["reason"].alias("reason"),
        fast["speed"].alias("s1"), slow["speed"].alias("s2"),
        fast["acceleration"].alias("a1"), slow["acceleration"].alias("a2"),
        fast["event_ms"].alias("t1"), slow["event_ms"].alias("t2"),
        fast["car_id"].alias("c1"), slow["car_id"].alias("c2"))
    disagree = checked.where(F.col("fast_ok") != F.col("reason").isNull())
    assert disagree.count() == 0, disagree.limit(5).collect()
    ok = checked.where("fast_ok")
    assert ok.count() > 100
    differ = ok.where("NOT (s1 <=> s2) OR NOT (a1 <=> a2 OR (isnan(a1) AND isnan(a2))) "
                      "OR NOT (t1 <=> t2) OR NOT (c1 <=> c2)")
    assert differ.count() == 0, differ.limit(5).collect()


def test_fuzzed_lines_match_reference_sql(spark, scratch):
    from compare import diff, duck_rows
    from tachyard.operators import readings as R
    from tachyard.plans import reference_sql as sql

    lines = _random_lines(23, 5000) + _shaped_lines(29, 5000) + [None]
    df = lines_df(spark, lines)
    df.coalesce(1).write.parquet(f"{scratch}/reading_lines.parquet")
    for name in ("alert_messages", "fleet_roster"):
        spark.createDataFrame([], {"alert_messages": "topic_partition INT, msg_offset BIGINT, "
                                   "broker_time TIMESTAMP, payload STRING",
                                   "fleet_roster": "car_id STRING, depot STRING, "
                                   "vehicle_class STRING"}[name]
                              ).write.parquet(f"{scratch}/{name}.parquet")
    for frame, query in ((R.valid_readings(df), sql.VALID_READINGS_SQL),
                         (R.reading_rejects(df), sql.READING_REJECTS_SQL)):
        _, expected = duck_rows(scratch, query)
        extra, missing = diff(frame.collect(), expected)
        assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
