"""Stream sources for the readings and alerts topics.

Two transports are supported.  A *folder topic* is a folder of Parquet files
(or a single Parquet file) with the stored-topic schema; new files are new
records, picked up in modification-time order.  A *Kafka topic* is read with
Spark's Kafka source when its connector is on the classpath; the record value
becomes the text column and the key is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tachyard import schemas


# Records that append_records puts into one file of a folder topic at most.
RECORDS_PER_FILE = 50_000


def append_records(records: DataFrame, path: str) -> None:
    """Append ``records`` to a folder topic, as many files written in parallel."""
    records.write.mode("append").option("maxRecordsPerFile", RECORDS_PER_FILE).parquet(path)


def files_for(max_records: int) -> int:
    """How many files of a folder topic hold at most ``max_records`` records, one at least."""
    return max(1, max_records // RECORDS_PER_FILE)


def folder_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (or one file) with a fixed schema.

    The path is given as a pattern that matches only itself, which the file source
    accepts for a single file as well as for a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def kafka_stream(spark: SparkSession, servers: str, topic: str, value_column: str,
                 starting_offsets: str = "latest", max_offsets: int = 10_000_000) -> DataFrame:
    """Stream a Kafka topic as (topic_partition, msg_offset, broker_time, text).

    ``starting_offsets`` applies only when the query has no checkpoint yet;
    afterwards the query resumes from its saved offsets.  A micro-batch takes at most
    ``max_offsets`` records, so a backlog is worked off in bounded steps.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .option("maxOffsetsPerTrigger", max_offsets)
           .load())
    return raw.select(F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("broker_time"),
                      F.col("value").cast("string").alias(value_column))


# Default topic names for the readings and the published alerts.
READINGS_TOPIC = "vehicle-readings"
ALERTS_TOPIC = "speeding-alerts"


def telemetry_kafka_stream(spark: SparkSession, servers: str,
                           topic: str = READINGS_TOPIC) -> DataFrame:
    """The readings topic from Kafka; a new query starts at the latest offset."""
    return kafka_stream(spark, servers, topic, "line", starting_offsets="latest")


def alert_kafka_stream(spark: SparkSession, servers: str,
                       topic: str = ALERTS_TOPIC) -> DataFrame:
    """The alerts topic from Kafka; a new query starts at the earliest offset,
    a restarted one at its saved position."""
    return kafka_stream(spark, servers, topic, "payload", starting_offsets="earliest")


def telemetry_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The readings topic as a stream of raw text lines."""
    return folder_stream(spark, path, schemas.READING_LINES, max_files_per_trigger)


def alert_stream(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The alerts topic as a stream of raw JSON payloads."""
    return folder_stream(spark, path, schemas.ALERT_MESSAGES, max_files_per_trigger)
