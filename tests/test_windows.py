"""Sliding windows, means, rounding and the speed filter."""

import itertools
import random

from pyspark.sql import functions as F

from helpers import BASE_MS, at, lines_df, reading_lines
from tachyard.operators import readings as R
from tachyard.operators import windows as W

# (vehicle, speed, ms offset) readings of the window-edge case.
EDGE_CASE = [("car1", 120, 0), ("car1", 110, 1000), ("car1", 72, 2000), ("car1", 140, 5000),
             ("car2", 100, 1000), ("car3", 101, 1999)]

EDGE_REPORTS = {
    ("car1", -4000): 120.0, ("car1", -2000): 100.67, ("car1", 0): 100.67,
    ("car1", 2000): 106.0, ("car1", 4000): 140.0,
    ("car2", -2000): 100.0, ("car2", 0): 100.0,
    ("car3", -2000): 101.0, ("car3", 0): 101.0,
}


def _readings(spark, triples):
    return R.valid_readings(lines_df(spark, reading_lines(triples)))


def test_window_edges_and_reports(spark):
    reports = W.reports(_readings(spark, EDGE_CASE)).collect()
    got = {(r.car_id, int((r.window_start - at(0)).total_seconds() * 1000)): r.avg_speed
           for r in reports}
    assert got == EDGE_REPORTS
    for r in reports:
        assert (r.window_end - r.window_start).total_seconds() == 5


def test_overspeed_filter_is_strict(spark):
    alerts = W.overspeed_alerts(_readings(spark, EDGE_CASE)).collect()
    keys = {(r.car_id, int((r.window_start - at(0)).total_seconds() * 1000)) for r in alerts}
    assert keys == {k for k, v in EDGE_REPORTS.items() if v > 100}


def test_sliding_window_counts(spark):
    rows = W.sliding_windows(_readings(spark, [("car1", 1, 0), ("car1", 1, 1000),
                                               ("car1", 1, -1)])).collect()
    per_reading = {}
    for r in rows:
        per_reading[r.msg_offset] = per_reading.get(r.msg_offset, 0) + 1
        assert r.window_start <= r.event_time < r.window_end
    assert per_reading == {0: 3, 1: 2, 2: 2}


def _mean_of(spark, speeds):
    triples = [("car1", s, 0) for s in speeds]
    return W.reports(_readings(spark, triples)).where(
        F.col("window_start") == F.lit(at(0))).first().avg_speed


def test_rounding_follows_half_up_of_the_double(spark):
    assert _mean_of(spark, [128] * 37 + [129] * 3) == 128.07
    assert _mean_of(spark, [100] * 7 + [101]) == 100.13
    assert _mean_of(spark, [100] * 249 + [101]) == 100.0
    assert _mean_of(spark, [0] * 7 + [-1]) == -0.12


def test_round_before_filter(spark):
    triples = [("car1", 100, 0)] * 249 + [("car1", 101, 0)]
    assert W.overspeed_alerts(_readings(spark, triples)).count() == 0


def test_repeats_count_and_matches_brute_force(spark):
    """Means over a random feed with repeats, odd ids and several readings
    per window, against a plain-Python model of the windows."""
    rnd = random.Random(7)
    cars = ["car1", "CAR1", "car1 ", "", "car２"]
    triples = [(rnd.choice(cars), rnd.randint(-5, 149), rnd.randint(-20000, 60000))
               for _ in range(400)]
    triples += triples[:40]
    expected = {}
    for car, speed, off in triples:
        ms = BASE_MS + off
        first = ms - ms % 2000
        for k in range(3):
            start = first - 2000 * k
            if start <= ms < start + 5000:
                s, n = expected.get((car, start), (0, 0))
                expected[(car, start)] = (s + speed, n + 1)
    got = W.window_avg_speed(_readings(spark, triples)).select(
        "car_id", F.unix_millis("window_start").alias("s"), "mean_speed", "readings").collect()
    assert {(r.car_id, r.s): (r.mean_speed, r.readings) for r in got} == {
        k: (s / n, n) for k, (s, n) in expected.items()}


def test_tumbling_windows_hold_each_reading_once(spark):
    triples = [("car1", v, off) for v, off in zip(itertools.cycle([90, 120]), range(0, 20000, 700))]
    rows = W.window_avg_speed(_readings(spark, triples), size="5 seconds", slide="5 seconds")
    assert rows.agg(F.sum("readings")).first()[0] == len(triples)
