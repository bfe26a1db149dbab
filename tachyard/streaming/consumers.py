"""Streaming consumers of the alerts topic and the exactly-once alert sink.

* :func:`alert_source_job` lands the raw records (start from the saved
  position, else the earliest).
* :func:`alert_table_job` parses them into the typed alert table, dropping
  bad messages without stopping.
* :func:`dedup_job` keeps one alert per (car_id, window_start): the first in
  feed order, across micro-batches and restarts.
* :func:`fleet_gate_job` keeps alerts of roster vehicles, looking the static
  roster up again in every micro-batch (stream-static semi join).
* :func:`fanout_job` delivers every record unchanged to several sinks.
* :func:`alert_sink_job` appends alert messages with a null key, exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.operators import alerts as A
from tachyard.operators import fleet as FL
from tachyard.sources import sinks
from tachyard.streaming.detection import read_sink, run_to_files
from tachyard.streaming.runner import run_available


def alert_source_job(spark: SparkSession, alerts: DataFrame, work_dir: str) -> DataFrame:
    run_to_files(alerts, f"{work_dir}/records", f"{work_dir}/checkpoint")
    return read_sink(spark, f"{work_dir}/records", alerts.schema)


def alert_table_job(spark: SparkSession, alerts: DataFrame, work_dir: str,
                    zone: str = "UTC") -> DataFrame:
    typed = A.ingest_alerts(alerts, zone)
    run_to_files(typed, f"{work_dir}/alerts", f"{work_dir}/checkpoint")
    return read_sink(spark, f"{work_dir}/alerts", typed.schema)


def fleet_gate_job(spark: SparkSession, alerts: DataFrame, roster: DataFrame,
                   work_dir: str, zone: str = "UTC") -> DataFrame:
    gated = FL.fleet_members(A.ingest_alerts(alerts, zone), roster)
    run_to_files(gated, f"{work_dir}/gated", f"{work_dir}/checkpoint")
    return read_sink(spark, f"{work_dir}/gated", gated.schema)


DEDUP_KEYS = ["car_id", "window_start"]


FIRST_SCHEMA = ("car_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, avg_speed DOUBLE, "
                "broker_time TIMESTAMP, topic_partition INT, msg_offset BIGINT, changed_by BIGINT")


def _newest_change(log: DataFrame) -> DataFrame:
    others = [c for c in log.columns if c not in (*DEDUP_KEYS, "changed_by", "day")]
    return log.groupBy(*DEDUP_KEYS).agg(F.max_by(F.struct(*others), "changed_by").alias("row")).select(
        *DEDUP_KEYS, "row.*")


def dedup_job(spark: SparkSession, alerts: DataFrame, work_dir: str, zone: str = "UTC") -> DataFrame:
    """Repeated alerts removed on (car_id, window_start) across batches and restarts.

    The first alert of each key in feed order is kept in a log, divided by the day of its
    window.  A batch reads only the days of its own alerts, and writes the keys that are new
    or that it has an earlier alert of.  So a repeat is recognised however late it comes, and
    the query itself keeps no state.
    """
    log = f"{work_dir}/firsts"
    day = F.date_format("window_start", "yyyyMMdd")

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        row = F.struct("window_end", "avg_speed", *FL.ALERT_FEED_ORDER)
        firsts = (batch.groupBy(*DEDUP_KEYS).agg(F.min_by(row, A.feed_key()).alias("row"))
                  .select(*DEDUP_KEYS, "row.*", day.alias("day")).persist())
        try:
            days = [found[0] for found in firsts.select("day").distinct().collect()]
            known = sinks.read_parts(spark, log, "day", days, FIRST_SCHEMA)
            known = _newest_change(known.where(F.col("changed_by") < batch_id)).select(
                *DEDUP_KEYS, A.feed_key().alias("known"))
            changed = firsts.join(known, DEDUP_KEYS, "left").where(
                F.col("known").isNull() | (A.feed_key() < F.col("known"))).drop("known")
            sinks.replace_parts(changed.withColumn("changed_by", F.lit(batch_id)), log, ["day", "changed_by"])
        finally:
            firsts.unpersist()

    run_available(A.ingest_alerts(alerts, zone).writeStream.foreachBatch(keep_first), f"{work_dir}/checkpoint")
    found = sinks.read_if_there(spark.read.schema(FIRST_SCHEMA).parquet, log)
    rows = spark.createDataFrame([], FIRST_SCHEMA) if found is None else found
    return _newest_change(rows).select(*DEDUP_KEYS, "window_end", "avg_speed", "broker_time")


def fanout_job(spark: SparkSession, alerts: DataFrame, sink_names: list[str],
               work_dir: str) -> DataFrame:
    """Every non-null record, unchanged, to every sink: one write per sink per
    batch under the batch id.  A failing sink fails the batch, which is then
    replayed on restart and rewrites the same folders."""
    records = alerts.where(F.col("payload").isNotNull()).select(
        "topic_partition", "msg_offset", "payload")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name in sink_names:
                batch.write.mode("overwrite").parquet(
                    f"{work_dir}/sinks/{name}/batch_id={batch_id:012d}")
        finally:
            batch.unpersist()

    run_available(records.writeStream.foreachBatch(deliver), f"{work_dir}/checkpoint")
    parts = [spark.read.schema(records.schema).parquet(f"{work_dir}/sinks/{name}")
             .select(F.lit(name).alias("sink"), "topic_partition", "msg_offset", "payload")
             for name in sink_names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def alert_sink_job(spark: SparkSession, messages: DataFrame, work_dir: str) -> DataFrame:
    """Append alert messages with a null record key to the alerts sink.

    The file sink commits each batch in its metadata log together with the
    checkpoint, so a stop and restart neither loses nor repeats a message.
    Null messages are never written.
    """
    records = (messages.where(F.col("payload").isNotNull())
               .select("payload", F.lit(None).cast("string").alias("record_key")))
    run_to_files(records, f"{work_dir}/topic", f"{work_dir}/checkpoint")
    return read_sink(spark, f"{work_dir}/topic", records.schema)


def kafka_alert_sink(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Start appending alert messages to a Kafka topic (null key).

    Spark's Kafka sink is at-least-once: readers de-duplicate on
    (car_id, window_start), as :func:`dedup_job` does.
    """
    records = (messages.where(F.col("payload").isNotNull())
               .select(F.lit(None).cast("binary").alias("key"),
                       F.col("payload").cast("binary").alias("value")))
    return (records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).outputMode("append").start())

