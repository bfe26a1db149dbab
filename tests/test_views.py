"""Dashboard views against hand-worked cases and a record-at-a-time model."""

import collections
import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import BASE
from tachyard import schemas
from tachyard.operators import alerts as A
from tachyard.operators import fleet as FL
from tachyard.operators import recency as RC
from tachyard.sources import tables

ROSTER = [f"car{i}" for i in range(10)]


def _roster(spark, ids=ROSTER):
    return spark.createDataFrame([(c, None, None) for c in ids], schemas.FLEET_ROSTER)


def _feed(spark, reports):
    """Alert rows in feed order from (vehicle, speed) pairs, one second apart."""
    rows = [(0, i, BASE + dt.timedelta(seconds=i), car, float(speed),
             BASE + dt.timedelta(seconds=i - 7), BASE + dt.timedelta(seconds=i - 2))
            for i, (car, speed) in enumerate(reports)]
    schema = ("topic_partition INT, msg_offset BIGINT, broker_time TIMESTAMP, car_id STRING, "
              "avg_speed DOUBLE, window_start TIMESTAMP, window_end TIMESTAMP")
    return spark.createDataFrame(rows, schema)


def _views(spark, reports, roster=None):
    roster = roster or _roster(spark)
    feed = _feed(spark, reports) if reports else _feed(spark, [("x", 0)]).where("false")
    gated = FL.fleet_members(feed, roster)
    snap = {r.car_id: r.avg_speed for r in FL.fleet_snapshot(roster, feed).collect()}
    stats = FL.fleet_stats(FL.fleet_snapshot(roster, feed)).first()
    hist = RC.recent_history(gated).orderBy("recency_rank").collect()
    series = {r.car_id: [p.speed for p in r.points]
              for r in RC.speed_series(RC.recent_per_vehicle(gated)).collect()}
    return snap, stats, hist, series


def test_empty_feed(spark):
    snap, stats, hist, series = _views(spark, [])
    assert snap == {c: 0.0 for c in ROSTER}
    assert (stats.total_cars, stats.overspeed_cars, stats.overspeed_pct) == (10, 0, "0.00%")
    assert hist == [] and series == {}


def test_gate_latest_and_share(spark):
    feed = [("car1", 120), ("car3", 101), ("car1", 140), ("car42", 130)]
    snap, stats, hist, _ = _views(spark, feed)
    assert snap["car1"] == 140.0 and snap["car3"] == 101.0 and "car42" not in snap
    assert stats.overspeed_pct == "20.00%"
    assert [h.avg_speed for h in hist] == [140.0, 101.0, 120.0]
    snap, stats, hist, _ = _views(spark, feed + [("car1", 90)])
    assert stats.overspeed_pct == "10.00%" and snap["car1"] == 90.0
    hist_df = RC.recent_history(FL.fleet_members(_feed(spark, feed + [("car1", 90)]),
                                                 _roster(spark)))
    normal = RC.history_filter(hist_df, status="normal").collect()
    assert len(normal) == 1 and normal[0].recency_rank == 1


def test_series_keeps_newest_thirty_oldest_first(spark):
    _, _, _, series = _views(spark, [("car1", 100 + i) for i in range(1, 32)])
    assert series["car1"] == [float(100 + i) for i in range(2, 32)]


def test_history_cap_applies_before_filter(spark):
    feed = [("car2", 110)] + [("car1", 120)] * 100
    snap, _, _, _ = _views(spark, feed)
    hist = RC.recent_history(FL.fleet_members(_feed(spark, feed), _roster(spark)))
    assert RC.history_filter(hist, car="car2").count() == 0
    assert snap["car2"] == 110.0


def test_empty_roster_gives_null_share(spark):
    stats = FL.fleet_stats(FL.fleet_snapshot(_roster(spark, []), _feed(spark, [("car1", 120)])))
    row = stats.first()
    assert (row.total_cars, row.overspeed_cars, row.overspeed_pct) == (0, 0, None)


def test_label_and_first_seen(spark):
    roster = _roster(spark, ["car3", "CAR12", "xcarcar", "car9"])
    feed = _feed(spark, [("car3", 120), ("CAR12", 130), ("xcarcar", 101), ("car3", 140)])
    got = {r.car_id: (r.label, r.first_seen) for r in FL.reporting_vehicles(feed, roster).collect()}
    assert got == {"car3": ("车辆-3", BASE), "CAR12": ("车辆-CAR12", BASE + dt.timedelta(seconds=1)),
                   "xcarcar": ("车辆-xcar", BASE + dt.timedelta(seconds=2))}


def _model(feed_rows, roster_ids, limit=100.0):
    """Plain model of the dashboard: one record at a time in feed order."""
    latest, series, history = {}, collections.defaultdict(lambda: collections.deque(maxlen=30)), []
    for r in feed_rows:
        if r.car_id not in roster_ids:
            continue
        latest[r.car_id] = r.avg_speed
        series[r.car_id].append(r.avg_speed)
        history.insert(0, r)
        del history[100:]
    snap = {c: latest.get(c, 0.0) for c in roster_ids}
    over = sum(1 for v in snap.values() if v > limit)
    return snap, over, {c: list(s) for c, s in series.items()}, history


def test_views_equal_record_at_a_time_model(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    roster = tables.fleet_roster(spark, data_dir)
    alerts = A.ingest_alerts(tables.alert_messages(spark, data_dir))
    feed = alerts.orderBy("broker_time", "topic_partition", "msg_offset").collect()
    roster_ids = {r.car_id for r in roster.collect()}
    snap, over, series, history = _model(feed, roster_ids)
    assert {r.car_id: r.avg_speed for r in FL.fleet_snapshot(roster, alerts).collect()} == snap
    stats = FL.fleet_stats(FL.fleet_snapshot(roster, alerts)).first()
    assert (stats.total_cars, stats.overspeed_cars) == (len(roster_ids), over)
    gated = FL.fleet_members(alerts, roster)
    got_series = {r.car_id: [p.speed for p in r.points]
                  for r in RC.speed_series(RC.recent_per_vehicle(gated)).collect()}
    assert got_series == series
    got_hist = RC.recent_history(gated).orderBy("recency_rank").collect()
    assert [(h.car_id, h.avg_speed, h.received_at) for h in got_hist] == [
        (h.car_id, h.avg_speed, h.broker_time) for h in history]


def test_stats_by_depot_groups_missing_depot(spark):
    roster = spark.createDataFrame([("car1", "north", None), ("car2", "north", None),
                                    ("car3", None, None)], schemas.FLEET_ROSTER)
    snap = FL.fleet_snapshot(roster, _feed(spark, [("car1", 120), ("car3", 130)]))
    stats = FL.fleet_stats(snap.join(roster.select("car_id", "depot"), "car_id"), group_by=["depot"])
    got = {r.depot: (r.total_cars, r.overspeed_cars, r.overspeed_pct) for r in stats.collect()}
    assert got == {"north": (2, 1, "50.00%"), None: (1, 1, "100.00%")}


def test_newest_through_an_intermediate_tier_equals_plain_top_n(spark):
    import random

    rnd = random.Random(3)
    reports = [(f"car{rnd.randint(0, 9)}", rnd.randint(90, 140)) for _ in range(3000)]
    feed = _feed(spark, reports)
    spread = feed.repartition(64)
    tiered = RC.newest(spread, 100, groups=8)
    plain = RC.newest(spread, 100, groups=1)
    from test_plans import plan_of

    assert "WindowGroupLimit" in plan_of(tiered)
    assert sorted(tiered.collect()) == sorted(plain.collect())
    assert sorted(plain.collect()) == sorted(feed.orderBy(
        F.col("broker_time").desc(), F.col("topic_partition").desc(),
        F.col("msg_offset").desc()).limit(100).collect())


def test_per_vehicle_tier_equals_plain_top_n(spark):
    import random

    rnd = random.Random(4)
    reports = [(rnd.choice(["car7"] * 5 + ["car1", "car2"]), rnd.randint(90, 140))
               for _ in range(3000)]
    spread = _feed(spark, reports).repartition(64)
    tiered = RC.recent_per_vehicle(spread, groups=8)
    plain = RC.recent_per_vehicle(spread, groups=1)
    assert sorted(tiered.collect()) == sorted(plain.collect())
