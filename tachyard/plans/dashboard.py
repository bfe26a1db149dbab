"""Dashboard views as batch jobs.

Two feeds drive the views.  The alert feed is the alerts topic, loaded and
gated by the roster, in broker order; it reproduces what the dashboard shows.
The report feed is computed from raw readings (5 s windows sliding by 2 s), in
``(window_end, car_id)`` order: its alert-only form is the end-to-end path,
and its unfiltered form gives each vehicle's current status instead of a
sticky speeding flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.functions.numeric import round_half_up_2
from tachyard.operators import alerts as A
from tachyard.operators import chains, devices
from tachyard.operators import fleet as FL
from tachyard.operators import readings as R
from tachyard.operators import recency as RC
from tachyard.operators import windows as W
from tachyard.sources import tables

HISTORY_CAR = "car7"
HISTORY_STATUS = "overspeed"


def _alerts(spark, data_dir) -> DataFrame:
    return A.ingest_alerts(tables.alert_messages(spark, data_dir))


def _roster(spark, data_dir) -> DataFrame:
    return tables.fleet_roster(spark, data_dir)


def _reports(spark, data_dir) -> DataFrame:
    return W.reports(R.valid_readings(tables.reading_lines(spark, data_dir)))


def fleet_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of roster vehicles only: the gate in front of every view."""
    return FL.fleet_members(_alerts(spark, data_dir), _roster(spark, data_dir))


def fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster vehicle's latest alert speed, 0.0 if it has none."""
    return FL.fleet_snapshot(_roster(spark, data_dir), _alerts(spark, data_dir))


def fleet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet size, speeding vehicles and their share of the roster."""
    return FL.fleet_stats(fleet_snapshot(spark, data_dir))


def reporting_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster vehicles that reported, first-seen time and display label."""
    return FL.reporting_vehicles(_alerts(spark, data_dir), _roster(spark, data_dir))


def recent_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 30 alerts of each roster vehicle, newest first."""
    feed = _alerts(spark, data_dir)
    ranked = RC.recent_per_vehicle(feed)
    return FL.fleet_members(ranked, _roster(spark, data_dir))


def speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest-first series of the newest 30 alert speeds per roster vehicle."""
    return RC.speed_series(recent_per_vehicle(spark, data_dir))


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 100 roster-fleet alerts, newest first."""
    gated = FL.fleet_members(_alerts(spark, data_dir), _roster(spark, data_dir))
    return RC.recent_history(gated)


def history_filter(spark: SparkSession, data_dir: str, car: str = HISTORY_CAR,
                   status: str = HISTORY_STATUS) -> DataFrame:
    """The 100-row history filtered by vehicle and status after the cap."""
    return RC.history_filter(recent_history(spark, data_dir), car, status)


def current_fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster vehicle's latest window report from raw readings, alert or
    not, with its window end; 0.0 and null when it never reported."""
    return FL.fleet_snapshot(_roster(spark, data_dir), _reports(spark, data_dir),
                             order=FL.REPORT_FEED_ORDER, keep=("avg_speed", "window_end"))


def current_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeding share of the roster fleet from every window report."""
    snap = FL.fleet_snapshot(_roster(spark, data_dir), _reports(spark, data_dir),
                             order=FL.REPORT_FEED_ORDER)
    return FL.fleet_stats(snap)


def _readings_alert_feed(spark, data_dir) -> DataFrame:
    alerts = W.overspeed_filter(_reports(spark, data_dir))
    return FL.fleet_members(alerts, _roster(spark, data_dir))


def readings_alert_fleet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: alerts detected from readings, gated, as the speeding share."""
    snap = FL.fleet_snapshot(_roster(spark, data_dir), _readings_alert_feed(spark, data_dir),
                             order=FL.REPORT_FEED_ORDER)
    return FL.fleet_stats(snap)


def readings_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: the newest 100 roster-fleet alerts detected from readings."""
    return RC.recent_history(_readings_alert_feed(spark, data_dir),
                             order=FL.REPORT_FEED_ORDER, time_col="window_end")


def fleet_stats_by_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speeding share per home depot: roster vehicles per depot (a
    missing depot is its own group) and those whose latest gated alert speed
    is above 100 km/h."""
    roster = _roster(spark, data_dir)
    snap = FL.fleet_snapshot(roster, _alerts(spark, data_dir))
    with_depot = snap.join(roster.select("car_id", "depot"), "car_id")
    return FL.fleet_stats(with_depot, group_by=["depot"])


def daily_depot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily management report: per depot, vehicles that drove and that were speeding."""
    return FL.daily_depot_report(_reports(spark, data_dir), _roster(spark, data_dir))


def depot_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet sizing: per depot and day, the most vehicles out at once and the hours driven."""
    readings = R.valid_readings(tables.reading_lines(spark, data_dir))
    return FL.depot_utilisation(chains.vehicle_trips(readings), _roster(spark, data_dir))


def device_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance list: devices that are silent, unknown, resend, send bad lines or report late."""
    return devices.device_health_report(tables.reading_lines(spark, data_dir), _roster(spark, data_dir))


def vehicle_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting vehicle: valid readings, first and last event time,
    window reports, speeding windows and the highest rounded window mean.

    One pass over the readings: the window aggregate also counts, per window,
    the readings whose event time lies within one slide of the window start.
    Every reading is in exactly one such window, so the per-vehicle sum of
    that count is the number of readings.
    """
    windows = W.sliding_windows(R.valid_readings(tables.reading_lines(spark, data_dir)))
    slide_us = 2_000_000
    own = F.unix_micros("event_time") - F.unix_micros("window_start") < F.lit(slide_us)
    per_window = windows.groupBy("car_id", "window_start").agg(
        F.avg("speed").alias("mean_speed"), F.count_if(own).alias("own_readings"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))
    rounded = per_window.withColumn("avg_speed", round_half_up_2(F.col("mean_speed")))
    return rounded.groupBy("car_id").agg(
        F.sum("own_readings").alias("readings"),
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("avg_speed") > F.lit(W.SPEED_LIMIT)).alias("speeding_windows"),
        F.max("avg_speed").alias("max_avg_speed"))
