"""Streaming jobs over a data folder, each run to the end of its input.

Each function streams a stored topic of ``data_dir`` (the folder transport of
:mod:`tachyard.sources.topics`), runs the query with ``availableNow`` under a
fresh folder below the session's shared checkpoint directory, and returns
what the query's sink holds.  A second call starts a new query; calling the
``*_job`` functions of :mod:`tachyard.streaming` with the same work folder
instead resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tachyard import schemas
from tachyard.session import new_work_dir
from tachyard.sources import tables, topics
from tachyard.streaming import consumers, detection
from tachyard.streaming.views import live_status_job, live_views_job

FANOUT_SINKS = ["dashboard", "archive"]


def _lines_path(data_dir: str) -> str:
    return tables.table_path(data_dir, "reading_lines")


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.alert_stream(spark, tables.table_path(data_dir, "alert_messages"))


def telemetry_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings topic as a stream of text lines, landed unchanged."""
    return detection.telemetry_source_job(spark, _lines_path(data_dir),
                                          new_work_dir(spark, "telemetry_source"))


def event_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings with payload event time under a 2 s watermark."""
    return detection.event_time_job(spark, _lines_path(data_dir),
                                    new_work_dir(spark, "event_time_watermark"))


def window_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed vehicle-window report from the readings stream."""
    return detection.report_stream_job(spark, _lines_path(data_dir),
                                       new_work_dir(spark, "window_report_stream"))


def overspeed_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming detection job: JSON alerts of closed windows."""
    return detection.alert_stream_job(spark, _lines_path(data_dir),
                                      new_work_dir(spark, "overspeed_alert_stream"))


def overspeed_alert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch detection writing one JSON line per alert to a fresh folder."""
    out = new_work_dir(spark, "overspeed_alert_files") + "/alerts"
    return detection.overspeed_alert_files(spark, data_dir, out)


def alert_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts topic read as a stream from the earliest record, unparsed."""
    return consumers.alert_source_job(spark, _alerts(spark, data_dir),
                                      new_work_dir(spark, "alert_source"))


def alert_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming consumer appending typed alerts; bad messages dropped."""
    return consumers.alert_table_job(spark, _alerts(spark, data_dir),
                                     new_work_dir(spark, "alert_table_stream"))


def alert_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert stream de-duplicated on (car_id, window_start) across batches."""
    return consumers.dedup_job(spark, _alerts(spark, data_dir),
                               new_work_dir(spark, "alert_dedup_stream"))


def fleet_gate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert stream gated by the static roster in every micro-batch."""
    return consumers.fleet_gate_job(spark, _alerts(spark, data_dir),
                                    tables.fleet_roster(spark, data_dir),
                                    new_work_dir(spark, "fleet_gate_stream"))


def alert_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert record delivered unchanged to each subscriber sink."""
    return consumers.fanout_job(spark, _alerts(spark, data_dir), FANOUT_SINKS,
                                new_work_dir(spark, "alert_fanout"))


def _live(spark: SparkSession, data_dir: str, name: str):
    return live_views_job(spark, _alerts(spark, data_dir), tables.fleet_roster(spark, data_dir),
                          new_work_dir(spark, name))


def live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintained latest alert speed of every roster vehicle."""
    return _live(spark, data_dir, "live_snapshot").current("snapshot")


def live_fleet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintained fleet size, speeding vehicles and their share."""
    return _live(spark, data_dir, "live_fleet_stats").current("stats")


def live_speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintained newest-30 speed series per roster vehicle."""
    return _live(spark, data_dir, "live_speed_series").current("series")


def live_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintained log of the newest 100 roster-fleet alerts."""
    return _live(spark, data_dir, "live_history").current("history")


def live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard job: all four views maintained by one query.  Returns
    the fleet statistics; the other views are read from the same work folder."""
    return _live(spark, data_dir, "live_views").current("stats")


def live_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two chained streams: the detection job lands every closed window
    report, and the dashboard job consumes that sink as a stream to keep each
    roster vehicle's current status; returns the maintained statistics."""
    work = new_work_dir(spark, "live_current_status")
    detection.report_stream_job(spark, _lines_path(data_dir), f"{work}/detect")
    reports = topics.folder_stream(spark, f"{work}/detect/reports", schemas.REPORT)
    live = live_status_job(spark, reports, tables.fleet_roster(spark, data_dir), f"{work}/views")
    return live.current("stats")
