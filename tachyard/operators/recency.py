"""Recency views: newest reports per vehicle, speed series, history log.

Per-vehicle top-N uses ``row_number() <= n``, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task sends at most ``n`` rows per vehicle however skewed the feed is.  The
fleet-wide top-N is a ``TakeOrderedAndProject``: every task keeps its own
newest ``n`` and a single task merges those bounded lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tachyard.functions.labels import status as status_label
from tachyard.operators.fleet import ALERT_FEED_ORDER, SPEED_LIMIT

SERIES_POINTS = 30
HISTORY_ROWS = 100
# Input partitions are grouped into at most this many groups before the final
# top-N, so the last task merges at most this many short lists, however many
# partitions the input has.
TIER_GROUPS = 1024


def _desc(order):
    return [F.col(c).desc() for c in order]


def _tiered(rows: DataFrame, keys: list[str], n: int, order, groups: int) -> DataFrame:
    """Reduce ``rows`` to ``n`` per key and group of input partitions.

    Each input partition belongs to one group, so the partial window limit
    before the shuffle already cuts every partition to ``n`` rows per key,
    and each group's task keeps ``n`` of what its partitions sent.  Which
    group a row lands in does not change the final top-N.
    """
    w = Window.partitionBy(*keys, "tier_group").orderBy(*_desc(order))
    return (rows.withColumn("tier_group", F.spark_partition_id() % F.lit(groups))
            .withColumn("tier_rank", F.row_number().over(w))
            .where(F.col("tier_rank") <= n)
            .drop("tier_group", "tier_rank"))


def recent_per_vehicle(feed: DataFrame, n: int = SERIES_POINTS, order=ALERT_FEED_ORDER,
                       keep=("broker_time", "avg_speed", "window_start", "window_end"),
                       groups: int = TIER_GROUPS) -> DataFrame:
    """Each vehicle's newest ``n`` rows, ``recency_rank`` 1 the newest.

    Rows are first reduced to ``n`` per vehicle and group of input
    partitions, so a vehicle that sends a third of all rows reaches its final
    task as at most ``groups`` short lists, not one list per partition.
    ``groups`` of 0 or 1 skips that tier (for small, bounded inputs).
    """
    cols = list(dict.fromkeys(list(keep) + list(order)))
    rows = feed.select("car_id", *[c for c in cols if c != "car_id"])
    if groups > 1:
        rows = _tiered(rows, ["car_id"], n, order, groups)
    w = Window.partitionBy("car_id").orderBy(*_desc(order))
    ranked = rows.withColumn("recency_rank", F.row_number().over(w)).where(
        F.col("recency_rank") <= n)
    return ranked.select("car_id", "recency_rank", *[c for c in keep if c != "car_id"])


def speed_series(recent: DataFrame, time_col: str = "broker_time") -> DataFrame:
    """One oldest-first array of (time, speed) points per vehicle, built from
    the ranked rows of :func:`recent_per_vehicle` (at most ``n`` per vehicle)."""
    pts = F.sort_array(F.collect_list(F.struct(
        F.col("recency_rank"), F.col(time_col).alias("time"), F.col("avg_speed").alias("speed"))),
        asc=False)
    return (recent.groupBy("car_id").agg(pts.alias("p"))
            .select("car_id", F.transform("p", lambda x: F.struct(
                x["time"].alias("time"), x["speed"].alias("speed"))).alias("points")))


def newest(feed: DataFrame, n: int, order=ALERT_FEED_ORDER,
           groups: int = TIER_GROUPS) -> DataFrame:
    """The newest ``n`` rows in feed order (in no particular row order).

    A plain ``orderBy(...).limit(n)`` sends ``n`` rows from every input
    partition to one task.  Here partitions are first reduced per group, so
    the last task merges at most ``groups`` lists of ``n`` rows.  ``groups``
    of 0 or 1 skips that tier.
    """
    rows = _tiered(feed, [], n, order, groups) if groups > 1 else feed
    return rows.orderBy(*_desc(order)).limit(n)


def recent_history(feed: DataFrame, n: int = HISTORY_ROWS, order=ALERT_FEED_ORDER,
                   time_col: str = "broker_time", limit: float = SPEED_LIMIT,
                   groups: int = TIER_GROUPS) -> DataFrame:
    """The newest ``n`` feed rows, newest first, as (rank, time, vehicle,
    speed, status).  Ranks are numbered after the limit, over ``n`` rows."""
    cols = list(dict.fromkeys(list(order) + [time_col, "car_id", "avg_speed"]))
    top = newest(feed.select(*cols), n, order, groups)
    w = Window.orderBy(*_desc(order))
    return top.select(
        F.row_number().over(w).alias("recency_rank"),
        F.col(time_col).alias("received_at"), "car_id", "avg_speed",
        status_label(F.col("avg_speed"), limit).alias("status"))


def history_filter(history: DataFrame, car: str = "all", status: str = "all") -> DataFrame:
    """Filter the capped history by vehicle and status; ``'all'`` disables a
    filter.  Ranks keep their values, so they may have gaps."""
    out = history
    if car != "all":
        out = out.where(F.col("car_id") == F.lit(car))
    if status != "all":
        out = out.where(F.col("status") == F.lit(status))
    return out
