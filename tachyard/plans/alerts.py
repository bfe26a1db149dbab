"""Jobs over the alerts topic: loading, labels, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tachyard.operators import alerts as A
from tachyard.operators import fleet as FL
from tachyard.operators import labels as LB
from tachyard.session import new_work_dir
from tachyard.sources import tables
from tachyard.sources.sinks import quarantine


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.ingest_alerts(tables.alert_messages(spark, data_dir))


def ingest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed alert reports; bad messages are dropped one by one."""
    return _alerts(spark, data_dir)


def alert_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of alert messages that cannot be loaded, with the reason."""
    return quarantine(A.alert_rejects(tables.alert_messages(spark, data_dir)),
                      f"{new_work_dir(spark, 'alert_rejects')}/table")


def alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per (car_id, window_start), the first in feed order."""
    return A.alert_dedup(_alerts(spark, data_dir))


def speed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert labelled overspeed or normal with its status message."""
    return LB.speed_status(_alerts(spark, data_dir))


def speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert's chart band: (80,100], (100,120] or none."""
    return LB.speed_bands(_alerts(spark, data_dir))


def gauge_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert's gauge zone, split at 0.8 of the 120 km/h dial."""
    return LB.gauge_zones(_alerts(spark, data_dir))


def latest_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's last alert in feed order (no roster gate)."""
    return FL.latest_speed(_alerts(spark, data_dir))


def off_roster_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles publishing alerts that are not on the roster, with counts."""
    return FL.off_roster_vehicles(_alerts(spark, data_dir), tables.fleet_roster(spark, data_dir))
