"""Depot utilisation and device health at their exact limits."""

import datetime as dt

from helpers import at, reading_lines
from tachyard import schemas
from tachyard.operators import fleet

HOUR = 3_600_000


def _roster(spark, *rows):
    return spark.createDataFrame([(*r, None) for r in rows], schemas.FLEET_ROSTER)


def test_trips_that_touch_overlap_and_midnight_cuts_them(spark):
    trips = spark.createDataFrame(
        [("a", at(22 * HOUR), at(25 * HOUR)), ("b", at(25 * HOUR), at(25 * HOUR)),
         ("c", at(25 * HOUR + 1), at(26 * HOUR)), ("d", at(0), at(HOUR)), ("x", at(0), at(HOUR))],
        "car_id string, trip_start timestamp, trip_end timestamp")
    roster = _roster(spark, ("a", "north"), ("b", "north"), ("c", "north"), ("d", None))
    found = {(r.day.day, r.depot): tuple(r)[2:] for r in fleet.depot_utilisation(trips, roster).collect()}
    assert found == {(1, "north"): (1, at(22 * HOUR), 2.0), (2, "north"): (2, at(25 * HOUR), 1 + (HOUR - 1) / HOUR),
                     (1, None): (1, at(0), 1.0)}
