"""Properties: results do not depend on partitioning; export and load are inverse."""

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import BASE, BASE_MS, lines_df
from tachyard import schemas
from tachyard.operators import alerts as A
from tachyard.operators import fleet as FL
from tachyard.operators import readings as R
from tachyard.operators import recency as RC
from tachyard.operators import windows as W


def _random_lines(seed, n):
    rnd = random.Random(seed)
    cars = ["car1", "car2", "CAR2", "car2 ", "", "车7", "car7"]
    lines = []
    for _ in range(n):
        car = rnd.choice(cars + ["car7"] * 5)
        lines.append(f"{car},{rnd.randint(0, 149)},{rnd.random() * 100:.6f},"
                     f"{BASE_MS + rnd.randint(0, 120_000)}")
    lines += ["junk", None, "car1,1,1.0"] * 3
    return lines


def test_detection_ignores_partitioning(spark):
    df = lines_df(spark, _random_lines(3, 3000))
    one = W.overspeed_alerts(R.valid_readings(df.coalesce(1)))
    many = W.overspeed_alerts(R.valid_readings(df.repartition(13)))
    assert sorted(one.collect()) == sorted(many.collect())


def test_views_ignore_partitioning(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 3), i, BASE + dt.timedelta(seconds=rnd.randint(0, 500)),
             rnd.choice(["car1", "car2", "car3", "car7", "car7", "car7"]),
             float(rnd.randint(9000, 14000)) / 100, BASE, BASE) for i in range(2000)]
    schema = ("topic_partition INT, msg_offset BIGINT, broker_time TIMESTAMP, car_id STRING, "
              "avg_speed DOUBLE, window_start TIMESTAMP, window_end TIMESTAMP")
    feed = spark.createDataFrame(rows, schema)
    roster = spark.createDataFrame([("car1", None, None), ("car7", None, None)],
                                   schemas.FLEET_ROSTER)
    for parts in (1, 7):
        f = feed.repartition(parts)
        gated = FL.fleet_members(f, roster)
        result = (sorted(FL.fleet_snapshot(roster, f).collect()),
                  RC.recent_history(gated).orderBy("recency_rank").collect(),
                  sorted(RC.speed_series(RC.recent_per_vehicle(gated)).collect()))
        if parts == 1:
            first = result
        else:
            assert result == first


def test_export_then_load_gives_the_alerts_back(spark):
    rnd = random.Random(11)
    alphabet = ["a", "Z", " ", '"', "\\", "\n", "é", "车", "\u0001", ",", "{", "😀"]
    rows = []
    for _ in range(500):
        car = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8)))
        speed = rnd.randint(-50000, 10_000_000) / 100.0
        start = BASE + dt.timedelta(milliseconds=rnd.randint(-10**9, 10**9))
        rows.append((car, speed, start, start + dt.timedelta(seconds=5)))
    alerts = spark.createDataFrame(rows, schemas.REPORT)
    msgs = A.export_alerts(alerts).select(
        F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("msg_offset"),
        F.lit(BASE).cast("timestamp").alias("broker_time"), "payload")
    back = A.ingest_alerts(msgs).select("car_id", "avg_speed", "window_start", "window_end")
    assert A.alert_rejects(msgs).count() == 0
    assert sorted(back.collect()) == sorted(alerts.collect())
