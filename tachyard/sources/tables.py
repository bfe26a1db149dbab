"""Batch readers for the stored topics and the roster.

A data folder holds one Parquet table per name (``reading_lines.parquet``,
``alert_messages.parquet``, ``fleet_roster.parquet``); each may be a single
file or a folder of part files.  Schemas are explicit so that nothing is
inferred, and every later projection or filter is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tachyard import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_messages")


def fleet_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fleet_roster")
