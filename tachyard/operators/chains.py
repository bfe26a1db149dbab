"""Chains of neighbouring intervals per vehicle: trips and speeding episodes.

A chain is a maximal run of one vehicle's intervals, by ascending start, in which each
starts soon enough after the one before it ended.  Chains are built in two steps: first
within every day, then across days, where only the chains of each day are left.  So the
intervals of a busy vehicle are spread over its days, and no task sorts all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tachyard.functions.numeric import round_half_up_2

DAY_MS = 86_400_000
PAUSE_MS = 5 * 60_000


def _chained(pieces: DataFrame, keys: list[str], reach_ms: int, merged: dict[str, Column]) -> DataFrame:
    ordered = Window.partitionBy(*keys).orderBy("from_ms")
    gap = F.col("from_ms") - F.lag("to_ms").over(ordered)
    numbered = pieces.withColumn("starts", F.coalesce(gap > reach_ms, F.lit(False)).cast("long"))
    numbered = numbered.withColumn(
        "chain", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "chain").agg(
        F.min("from_ms").alias("from_ms"), F.max("to_ms").alias("to_ms"),
        *[rule.alias(name) for name, rule in merged.items()]).drop("chain")


def chains(pieces: DataFrame, reach_ms: int, merged: dict[str, Column]) -> DataFrame:
    """Join the intervals ``from_ms .. to_ms`` of each ``car_id`` into chains.

    An interval belongs to the chain before it if it starts at most ``reach_ms`` after that
    chain's latest end (a negative reach asks for an overlap).  Starts must be distinct per
    vehicle, and ends must rise with them.  ``merged`` says how the other columns of a
    chain come from those of its parts; each rule is applied twice.
    """
    day = F.col("from_ms") - F.pmod(F.col("from_ms"), F.lit(DAY_MS))
    daily = _chained(pieces.withColumn("day", day), ["car_id", "day"], reach_ms, merged).drop("day")
    return _chained(daily, ["car_id"], reach_ms, merged)


def vehicle_trips(readings: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Each vehicle's readings split into trips wherever it pauses for more than ``pause_ms``.

    Readings within one stretch of ``pause_ms`` on the clock always share a trip, so they
    are summed up per stretch first, before the shuffle.  What is left to be ordered is at
    most one row per vehicle and stretch, however many readings it sends.
    """
    event_ms = F.unix_millis("event_time")
    stretches = (readings.where("event_time is not null")
                 .select("car_id", "speed", event_ms.alias("ms"),
                         (event_ms - F.pmod(event_ms, F.lit(pause_ms))).alias("stretch"))
                 .groupBy("car_id", "stretch")
                 .agg(F.min("ms").alias("from_ms"), F.max("ms").alias("to_ms"),
                      F.count("*").alias("readings"), F.sum("speed").alias("speeds"),
                      F.max("speed").alias("top_speed")).drop("stretch"))
    trips = chains(stretches, pause_ms, {
        "readings": F.sum("readings"), "speeds": F.sum("speeds"), "top_speed": F.max("top_speed")})
    return trips.select(
        "car_id", F.timestamp_millis("from_ms").alias("trip_start"),
        F.timestamp_millis("to_ms").alias("trip_end"), "readings",
        round_half_up_2(F.col("speeds").cast("double") / F.col("readings")).alias("avg_speed"),
        "top_speed")


def speeding_episodes(alerts: DataFrame) -> DataFrame:
    """Each vehicle's overlapping speeding alerts joined into episodes."""
    windows = alerts.select(
        "car_id", F.unix_millis("window_start").alias("from_ms"),
        F.unix_millis("window_end").alias("to_ms"), F.lit(1).cast("long").alias("alerts"),
        F.col("avg_speed").alias("top_speed"))
    # Windows that only touch do not overlap.
    episodes = chains(windows, -1, {"alerts": F.sum("alerts"), "top_speed": F.max("top_speed")})
    return episodes.select(
        "car_id", F.timestamp_millis("from_ms").alias("episode_start"),
        F.timestamp_millis("to_ms").alias("episode_end"), "alerts", "top_speed")
