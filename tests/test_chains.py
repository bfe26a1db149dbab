"""Trips and speeding episodes at their exact limits."""

import random

from helpers import at, lines_df, reading_lines
from tachyard.operators import chains
from tachyard.operators import readings as R
from tachyard.operators import windows as W

MINUTE = 60_000
DAY = 24 * 60 * MINUTE


def _readings(spark, triples, **options):
    return R.valid_readings(lines_df(spark, reading_lines(triples)), **options)


def _trips(spark, triples):
    return sorted(tuple(r) for r in chains.vehicle_trips(_readings(spark, triples)).collect())


def test_a_pause_of_five_minutes_stays_in_the_trip(spark):
    trips = _trips(spark, [("a", 10, 0), ("a", 21, 5 * MINUTE), ("a", 30, 10 * MINUTE + 1)])
    assert trips == [("a", at(0), at(5 * MINUTE), 2, 15.5, 21),
                     ("a", at(10 * MINUTE + 1), at(10 * MINUTE + 1), 1, 30.0, 30)]


def test_trips_pass_midnight_and_vehicles_are_told_apart_exactly(spark):
    trips = _trips(spark, [("", 1, 0), ("A", 2, 0), ("a", 5, DAY - 1), ("a", 7, DAY + 4 * MINUTE)])
    assert trips == [("", at(0), at(0), 1, 1.0, 1), ("A", at(0), at(0), 1, 2.0, 2),
                     ("a", at(DAY - 1), at(DAY + 4 * MINUTE), 2, 6.0, 7)]


def test_trips_equal_a_walk_over_sorted_readings_in_any_order(spark):
    rng = random.Random(5)
    triples, now = [], -3 * DAY
    for _ in range(400):
        now += rng.choice([0, 1000, 299_999, 300_000, 300_001, 7 * MINUTE, DAY // 3])
        triples.append((rng.choice("ab"), rng.randrange(-5, 150), now))
    expected = []
    for car in "ab":
        trip = []
        for _, speed, when in [t for t in triples if t[0] == car] + [(car, 0, 10**12)]:
            if trip and when - trip[-1][1] > 5 * MINUTE:
                expected.append((car, at(trip[0][1]), at(trip[-1][1]), len(trip), max(s for s, _ in trip)))
                trip = []
            trip.append((speed, when))
    rng.shuffle(triples)
    assert [(*t[:4], t[5]) for t in _trips(spark, triples)] == sorted(expected)


def _episodes(spark, starts):
    rows = [("a", 100.0 + k, at(1000 * s), at(1000 * s + 5000)) for k, s in enumerate(starts)]
    alerts = spark.createDataFrame(rows, "car_id string, avg_speed double, window_start timestamp, window_end timestamp")
    return sorted(tuple(r) for r in chains.speeding_episodes(alerts).collect())


def test_windows_four_seconds_apart_join_and_six_do_not(spark):
    assert _episodes(spark, [0, 4, 10]) == [("a", at(0), at(9000), 2, 101.0),
                                            ("a", at(10000), at(15000), 1, 102.0)]
    # across midnight
    assert _episodes(spark, [86398, 86400, 86406]) == [
        ("a", at(86398000), at(86405000), 2, 101.0), ("a", at(86406000), at(86411000), 1, 102.0)]


def test_windows_that_touch_are_separate_episodes(spark):
    assert len(_episodes(spark, [0, 5])) == 2


def test_no_readings_give_no_trips_and_no_episodes(spark):
    readings = _readings(spark, [])
    assert chains.vehicle_trips(readings).count() == 0
    assert chains.speeding_episodes(W.overspeed_alerts(readings)).count() == 0
