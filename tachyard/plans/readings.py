"""Jobs over the readings topic: parsing, windows, reports and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tachyard.operators import alert_table, chains
from tachyard.operators import alerts as A
from tachyard.operators import labels as LB
from tachyard.operators import readings as R
from tachyard.operators import windows as W
from tachyard.session import new_work_dir
from tachyard.sources import tables
from tachyard.sources.sinks import quarantine


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.valid_readings(tables.reading_lines(spark, data_dir))


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the valid lines; invalid ones are left out."""
    return _readings(spark, data_dir)


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings; the job fails on the first invalid line."""
    return R.ingest_telemetry(tables.reading_lines(spark, data_dir))


def reading_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of invalid reading records with their first failing check."""
    return quarantine(R.reading_rejects(tables.reading_lines(spark, data_dir)),
                      f"{new_work_dir(spark, 'reading_rejects')}/table")


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected reading records per reason, for data-quality monitoring."""
    return R.reject_reason_counts(tables.reading_lines(spark, data_dir))


def reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records de-duplicated on (topic_partition, msg_offset)."""
    return R.reading_dedup(tables.reading_lines(spark, data_dir))


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading in every 5 s window, sliding by 2 s, holding it."""
    return W.sliding_windows(_readings(spark, data_dir))


def window_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed and reading count per vehicle and sliding window."""
    return W.window_avg_speed(_readings(spark, data_dir))


def window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle-window report, mean rounded to two decimals."""
    return W.reports(_readings(spark, data_dir))


def overspeed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose rounded mean is strictly above 100 km/h."""
    return W.overspeed_filter(W.reports(_readings(spark, data_dir)))


def overspeed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detection job in batch: raw lines in, speeding alerts out."""
    return W.overspeed_alerts(_readings(spark, data_dir))


def tumbling_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean speed per vehicle over non-overlapping 5 s windows."""
    return W.reports(_readings(spark, data_dir), size="5 seconds", slide="5 seconds")


def speed_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-window reports per chart band, the no-band group included."""
    return LB.speed_band_counts(W.reports(_readings(spark, data_dir)))


def export_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected alerts as the JSON messages published on the alerts topic."""
    return A.export_alerts(overspeed_alerts(spark, data_dir))


def alert_table_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lasting alert table after one nightly run for each day of the readings topic."""
    root = f"{new_work_dir(spark, 'alert_table')}/table"
    return alert_table.load_all(tables.reading_lines(spark, data_dir), root).read()


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip log: each vehicle's readings split at pauses of more than 5 minutes."""
    return chains.vehicle_trips(_readings(spark, data_dir))


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident log: each vehicle's overlapping speeding alerts as one episode."""
    return chains.speeding_episodes(overspeed_alerts(spark, data_dir))
