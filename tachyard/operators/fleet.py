"""Fleet views: roster gate, latest speed, snapshot, statistics, vehicles.

A *feed* is a table of reports with an ordering; the dashboard processes it
in that order.  Alerts read from the alerts topic are ordered by
``(broker_time, topic_partition, msg_offset)``; reports computed from readings
by ``(window_end, car_id)``.  Views aggregate per vehicle first (partial
aggregation keeps a hot vehicle to one row per map task) and join the roster
afterwards, so the join sees at most one row per vehicle.  Joins are plain
equi-joins: the planner broadcasts the roster only when its measured size is
under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tachyard.functions.labels import vehicle_label
from tachyard.functions.numeric import percent_text

ALERT_FEED_ORDER = ["broker_time", "topic_partition", "msg_offset"]
REPORT_FEED_ORDER = ["window_end", "car_id"]
SPEED_LIMIT = 100.0
HOUR_MS = 3_600_000


def _order_key(order):
    return F.struct(*[F.col(c) for c in order])


def fleet_members(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows whose car_id exactly equals a roster car_id (case, spaces and
    Unicode count); repeated rows stay."""
    return feed.join(roster.select("car_id"), "car_id", "left_semi").select(*feed.columns)


def off_roster_vehicles(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Vehicles in the feed with no exactly equal roster entry, with their
    number of rows."""
    counts = feed.groupBy("car_id").agg(F.count(F.lit(1)).alias("alerts"))
    return counts.join(roster.select("car_id"), "car_id", "left_anti")


def latest_speed(feed: DataFrame, order=ALERT_FEED_ORDER,
                 keep=("avg_speed", "window_start", "window_end", "broker_time")) -> DataFrame:
    """Each vehicle's last row in feed order; values never expire."""
    last = F.max_by(F.struct(*keep), _order_key(order))
    return feed.groupBy("car_id").agg(last.alias("r")).select("car_id", "r.*")


def fleet_snapshot(roster: DataFrame, feed: DataFrame, order=ALERT_FEED_ORDER,
                   keep=("avg_speed",)) -> DataFrame:
    """One row per roster vehicle with the avg_speed of its last feed row,
    or 0.0 when it has none.  Vehicles not on the roster give no row."""
    latest = latest_speed(feed, order, keep)
    snap = roster.select("car_id").join(latest, "car_id", "left")
    return snap.select("car_id", F.coalesce(F.col("avg_speed"), F.lit(0.0)).alias("avg_speed"),
                       *[c for c in keep if c != "avg_speed"])


def fleet_stats(snapshot: DataFrame, limit: float = SPEED_LIMIT,
                group_by: list[str] | None = None) -> DataFrame:
    """Fleet size, vehicles whose current speed is above ``limit``, and that
    count as a two-decimal percentage of the whole roster (or of each group
    of ``group_by``)."""
    keys = list(group_by or [])
    measures = [F.count(F.lit(1)).alias("total_cars"),
                F.count_if(F.col("avg_speed") > F.lit(float(limit))).alias("overspeed_cars")]
    counted = snapshot.groupBy(*keys).agg(*measures) if keys else snapshot.agg(*measures)
    return counted.select(*keys, "total_cars", "overspeed_cars",
                          percent_text(F.col("overspeed_cars"), F.col("total_cars"))
                          .alias("overspeed_pct"))


def reporting_vehicles(feed: DataFrame, roster: DataFrame,
                       time_col: str = "broker_time") -> DataFrame:
    """Roster vehicles with at least one feed row, the time first seen and
    the display label, in first-seen order (one row per vehicle, so the sort
    is over a fleet-sized table)."""
    first = feed.groupBy("car_id").agg(F.min(time_col).alias("first_seen"))
    gated = first.join(roster.select("car_id"), "car_id", "left_semi")
    return (gated.select("car_id", "first_seen", vehicle_label(F.col("car_id")).alias("label"))
            .orderBy("first_seen", "car_id"))


def daily_depot_report(reports: DataFrame, roster: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """Per UTC day and depot: roster vehicles, those that reported, those that were speeding
    with their share of the depot's whole roster, and the day's top speed.

    Reports are reduced to one row per vehicle and day before they meet the roster, so
    distinct vehicles are plain counts afterwards.  A missing depot is a group of its own.
    """
    days = reports.groupBy("car_id", F.to_date("window_start").alias("day")).agg(
        F.max("avg_speed").alias("top_speed"))
    totals = roster.groupBy(F.col("depot").alias("of_depot")).agg(F.count("*").alias("total_cars"))
    seen = days.join(roster.select("car_id", "depot"), "car_id").groupBy("day", "depot").agg(
        F.count("*").alias("reporting_cars"),
        F.count_if(F.col("top_speed") > F.lit(float(limit))).alias("overspeed_cars"),
        F.max("top_speed").alias("top_speed"))
    share = F.col("overspeed_cars") / F.col("total_cars") * 100
    return seen.join(totals, F.col("depot").eqNullSafe(F.col("of_depot"))).select(
        "day", "depot", "total_cars", "reporting_cars", "overspeed_cars",
        share.alias("overspeed_pct"), "top_speed")


def depot_utilisation(trips: DataFrame, roster: DataFrame) -> DataFrame:
    """Per UTC day and depot: the most vehicles out at once, when that first was, and hours driven.

    A vehicle is out from the start to the end of a trip, both included.  Trips are cut at
    full hours, so that every hour of a depot is counted by itself and a busy day is spread
    over 24 groups.
    """
    def hour_of(ms: str) -> Column:
        return F.col(ms) - F.pmod(ms, F.lit(HOUR_MS))
    out = trips.join(roster.select("car_id", "depot"), "car_id").select(
        "depot", F.unix_millis("trip_start").alias("from_ms"), F.unix_millis("trip_end").alias("to_ms"))
    hours = out.select("*", F.explode(F.sequence(hour_of("from_ms"), hour_of("to_ms"), F.lit(HOUR_MS)))
                       .alias("hour")).select(
        "depot", "hour", F.greatest("from_ms", "hour").alias("from_ms"),
        F.least("to_ms", F.col("hour") + HOUR_MS).alias("to_ms"))
    # A vehicle that leaves still counts at that instant, so it is taken off just after.
    changes = hours.select("depot", "hour", F.inline(F.array(
        F.struct(F.col("from_ms").alias("ms"), F.lit(1).alias("change"),
                 (F.col("to_ms") - F.col("from_ms")).alias("driven")),
        F.struct((F.col("to_ms") + 1).alias("ms"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("driven")))))
    moments = changes.groupBy("depot", "hour", "ms").agg(
        F.sum("change").alias("change"), F.sum("driven").alias("driven"))
    so_far = Window.partitionBy("depot", "hour").orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("cars"), (-F.col("ms")).alias("earlier")))
    days = moments.withColumn("cars", F.sum("change").over(so_far)).groupBy(
        F.to_date(F.timestamp_millis("hour")).alias("day"), "depot").agg(
        peak.alias("peak"), F.sum("driven").alias("driven"))
    return days.select(
        "day", "depot", F.col("peak.cars").alias("peak_cars"),
        F.timestamp_millis(-F.col("peak.earlier")).alias("peak_time"),
        (F.col("driven") / HOUR_MS).alias("driving_hours"))
