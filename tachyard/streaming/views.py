"""Live dashboard views maintained from the alert stream.

The alert stream is loaded, gated by the static roster (a stream-static semi
join, so the roster is looked up again in every micro-batch) and handed to
``foreachBatch``.  Each batch is folded into two tables that every view is
read from (see :class:`tachyard.sources.sinks.ChangingTable`):

* points: the newest 30 reports of each vehicle; a batch writes only the
  vehicles it has reports of;
* history: the newest 100 reports of the fleet.

Both are always kept, so a view that nobody has asked for yet still has all
earlier alerts.  A replayed batch rewrites its own part, and no batch
overwrites what it reads.

The same job runs over the detection job's window reports (every closed
window, not only alerts), which gives each vehicle's current status instead
of a speeding flag that sticks until the next alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from tachyard.operators import alerts as A
from tachyard.operators import fleet as FL
from tachyard.operators import recency as RC
from tachyard.sources import sinks
from tachyard.streaming.runner import run_available


class Feed:
    """How a feed is ordered and which column is its time.

    The alert feed is ordered by ``(broker_time, topic_partition,
    msg_offset)`` with the broker time as time; the report feed (window
    reports from the detection job) by ``(window_end, car_id)`` with the
    window end as time.  Results do not depend on how rows were split into
    batches, only on this order.  Columns stand in this order too.
    """

    def __init__(self, schema: StructType, order: list[str], time_col: str):
        self.schema, self.order, self.time_col = schema, list(order), time_col
        self.point = StructType([f for f in schema if f.name != "car_id"])


ALERT_FEED = Feed(StructType([
    StructField("car_id", StringType()),
    StructField("broker_time", TimestampType()),
    StructField("topic_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("avg_speed", DoubleType()),
]), FL.ALERT_FEED_ORDER, "broker_time")

REPORT_FEED = Feed(StructType([
    StructField("car_id", StringType()),
    StructField("window_end", TimestampType()),
    StructField("avg_speed", DoubleType()),
]), FL.REPORT_FEED_ORDER, "window_end")


class LiveViews:
    """Folds micro-batches of a gated feed into what the dashboard views are read from."""

    def __init__(self, spark: SparkSession, roster: DataFrame, root: str,
                 series_points: int = RC.SERIES_POINTS, history_rows: int = RC.HISTORY_ROWS,
                 limit: float = FL.SPEED_LIMIT, feed: Feed = ALERT_FEED):
        self.roster, self.feed, self.limit = roster, feed, limit
        self.n_points, self.n_history = series_points, history_rows
        points = StructType([feed.schema["car_id"], StructField("points", ArrayType(feed.point))])
        self.points = sinks.ChangingTable(spark, f"{root}/points", points, key="car_id")
        self.history = sinks.ChangingTable(spark, f"{root}/history", feed.schema)

    def _fold_points(self, batch: DataFrame, batch_id: int) -> None:
        # one micro-batch: no intermediate top-N tier
        recent = RC.recent_per_vehicle(batch, n=self.n_points, order=self.feed.order,
                                       keep=self.feed.point.names, groups=0)
        new = recent.groupBy("car_id").agg(F.collect_list(F.struct(*self.feed.point.names)).alias("new"))
        both = new.join(self.points.read(batch_id - 1), "car_id", "left")
        merged = F.sort_array(F.coalesce(F.concat("new", "points"), "new"), asc=False)
        self.points.write(both.select("car_id", F.slice(merged, 1, self.n_points).alias("points")), batch_id)

    def _fold_history(self, batch: DataFrame, batch_id: int) -> None:
        merged = self.history.read(batch_id - 1).unionByName(batch)
        self.history.write(RC.newest(merged, self.n_history, self.feed.order, groups=0), batch_id)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Fold in one batch.  It counts once its history is written, which comes last."""
        batch = batch.select(*self.feed.schema.names).persist()
        try:
            self._fold_points(batch, batch_id)
            self._fold_history(batch, batch_id)
        finally:
            batch.unpersist()

    def current(self, view: str) -> DataFrame:
        """``snapshot``, ``stats``, ``series`` or ``history`` after the newest complete batch.

        Before any alert, every roster vehicle is at 0.0 and the history is empty.
        """
        last = self.history.latest()
        if view == "history":
            return RC.recent_history(self.history.read(last), n=self.n_history, order=self.feed.order,
                                     time_col=self.feed.time_col, limit=self.limit, groups=0)
        points = self.points.read(last).select("car_id", F.posexplode("points").alias("at", "point")).select(
            "car_id", (F.col("at") + 1).alias("recency_rank"), "point.*")
        if view == "series":
            return RC.speed_series(points, time_col=self.feed.time_col)
        snapshot = FL.fleet_snapshot(self.roster, points.where("recency_rank = 1"), order=self.feed.order)
        if view == "snapshot":
            return snapshot
        if view == "stats":
            return FL.fleet_stats(snapshot, self.limit)
        raise ValueError(f"there is no view {view!r}")


def live_views_job(spark: SparkSession, alerts: DataFrame, roster: DataFrame, work_dir: str,
                   zone: str = "UTC") -> LiveViews:
    """Run the dashboard job over the available alerts; returns the views."""
    gated = FL.fleet_members(A.ingest_alerts(alerts, zone), roster)
    live = LiveViews(spark, roster, f"{work_dir}/views")
    run_available(gated.writeStream.foreachBatch(live.update), f"{work_dir}/checkpoint")
    return live


def start_live_views(spark: SparkSession, alerts: DataFrame, roster: DataFrame, work_dir: str,
                     trigger_interval: str = "5 seconds", zone: str = "UTC"):
    """Start the dashboard job as a long-running query; returns the query and
    the :class:`LiveViews` whose ``current(view)`` reads the newest state."""
    gated = FL.fleet_members(A.ingest_alerts(alerts, zone), roster)
    live = LiveViews(spark, roster, f"{work_dir}/views")
    query = (gated.writeStream.foreachBatch(live.update)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(processingTime=trigger_interval).start())
    return query, live


def live_status_job(spark: SparkSession, reports: DataFrame, roster: DataFrame,
                    work_dir: str) -> LiveViews:
    """Run the dashboard views over a stream of window reports (for example
    the sink of :func:`tachyard.streaming.detection.report_stream_job`)."""
    gated = FL.fleet_members(reports.select("car_id", "window_end", "avg_speed"), roster)
    live = LiveViews(spark, roster, f"{work_dir}/views", feed=REPORT_FEED)
    run_available(gated.writeStream.foreachBatch(live.update), f"{work_dir}/checkpoint")
    return live
