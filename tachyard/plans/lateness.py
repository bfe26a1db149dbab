"""Lateness jobs: what the detection stream counts when readings arrive in
broker order, decided record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tachyard.operators import lateness as LT
from tachyard.operators import readings as R
from tachyard.sources import tables


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.valid_readings(tables.reading_lines(spark, data_dir), keep_broker_time=True)


def late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle window: readings counted because they arrived while the
    window was open, readings silently left out because it had closed, and
    the mean over the counted ones."""
    return LT.late_window_report(_arrivals(spark, data_dir))


def arrival_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts the detection stream publishes for the topic in broker order."""
    return LT.arrival_order_alerts(_arrivals(spark, data_dir))


def watermark_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late readings and wrong alerts for several lateness allowances of the detection job."""
    return LT.watermark_delay_report(_arrivals(spark, data_dir))


def alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts the detection stream missed, should not have sent, or sent with another speed."""
    return LT.alert_corrections(_arrivals(spark, data_dir))
