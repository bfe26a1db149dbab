"""The streaming detection job and its building blocks.

Readings stream in as raw lines, are parsed (invalid lines are left out),
get their event time from the payload and a watermark 2 s behind the largest
event time seen by the query (shared by all vehicles).  Means are kept per
vehicle and sliding window in the state store and emitted once, in append
mode, when the watermark passes the window end; the state is then dropped.
A reading arriving after its window closed is silently left out of that
window but still counts in the windows that are open.  Alerts are written as
JSON text to an exactly-once file sink; the checkpoint holds offsets and open
windows so a restarted job continues without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tachyard.functions.numeric import round_half_up_2
from tachyard.operators import alerts as A
from tachyard.operators import readings as R
from tachyard.operators import windows as W
from tachyard.sources import tables, topics
from tachyard.streaming.runner import run_available

WATERMARK_DELAY = "2 seconds"


def with_event_time(lines: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Typed readings with a watermark ``delay`` behind the largest event time."""
    return R.valid_readings(lines).withWatermark("event_time", delay)


def report_stream(lines: DataFrame, size: str = W.WINDOW_SIZE, slide: str = W.WINDOW_SLIDE,
                  delay: str = WATERMARK_DELAY) -> DataFrame:
    """Every closed vehicle-window report (append mode, no speed filter)."""
    return W.reports(with_event_time(lines, delay), size, slide)


def alert_stream(lines: DataFrame, size: str = W.WINDOW_SIZE, slide: str = W.WINDOW_SLIDE,
                 delay: str = WATERMARK_DELAY, limit: float = W.SPEED_LIMIT,
                 zone: str = "UTC") -> DataFrame:
    """Closed windows above the limit as JSON alert messages."""
    alerts = W.overspeed_filter(report_stream(lines, size, slide, delay), limit)
    return A.export_alerts(alerts, zone)


def run_to_files(stream: DataFrame, out_dir: str, checkpoint: str,
                 fmt: str = "parquet") -> None:
    """Append ``stream`` to an exactly-once file sink until input runs out."""
    run_available(stream.writeStream.format(fmt).outputMode("append"), checkpoint, out_dir)


def read_sink(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Committed contents of a file sink (its metadata log decides)."""
    return spark.read.schema(schema).parquet(out_dir)


def telemetry_source_job(spark: SparkSession, topic_path: str, work_dir: str) -> DataFrame:
    """Subscribe to the readings topic, keep each record's value as text, and
    land the records unchanged; the checkpoint holds the read position."""
    lines = topics.telemetry_stream(spark, topic_path)
    run_to_files(lines, f"{work_dir}/lines", f"{work_dir}/checkpoint")
    return read_sink(spark, f"{work_dir}/lines", lines.schema)


def event_time_job(spark: SparkSession, topic_path: str, work_dir: str,
                   delay: str = WATERMARK_DELAY) -> DataFrame:
    """Typed readings with payload event time and a shared watermark."""
    readings = with_event_time(topics.telemetry_stream(spark, topic_path), delay)
    run_to_files(readings, f"{work_dir}/readings", f"{work_dir}/checkpoint")
    return read_sink(spark, f"{work_dir}/readings", readings.schema)


def report_stream_job(spark: SparkSession, topic_path: str, work_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Every closed vehicle-window report, as views need for current status."""
    stream = report_stream(topics.telemetry_stream(spark, topic_path, max_files_per_trigger))
    run_to_files(stream, f"{work_dir}/reports", f"{work_dir}/checkpoint")
    return read_sink(spark, f"{work_dir}/reports", stream.schema)


def alert_stream_job(spark: SparkSession, topic_path: str, work_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The detection job: readings in, JSON alerts out, checkpointed."""
    stream = alert_stream(topics.telemetry_stream(spark, topic_path, max_files_per_trigger))
    run_to_files(stream, f"{work_dir}/alerts", f"{work_dir}/checkpoint")
    return read_sink(spark, f"{work_dir}/alerts", stream.schema)


def overspeed_alert_files(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Batch detection writing one JSON text line per alert to ``out_dir``.

    The folder is written with Spark's commit protocol, so it holds every
    alert exactly once or, if the job fails, no committed output.
    """
    alerts = W.overspeed_alerts(R.valid_readings(tables.reading_lines(spark, data_dir)))
    messages = A.export_alerts(alerts).select("payload")
    messages.write.mode("errorifexists").text(out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("payload"))


def counted_report_stream(lines: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Closed vehicle-window reports with the number of readings counted."""
    means = W.window_avg_speed(with_event_time(lines, delay))
    return means.select("car_id", round_half_up_2(F.col("mean_speed")).alias("avg_speed"),
                        "window_start", "window_end", "readings")


def closed_windows_job(spark: SparkSession, lines: DataFrame, work_dir: str,
                       delay: str = WATERMARK_DELAY) -> DataFrame:
    """Every vehicle window, emitted once when the watermark passes its end,
    tagged with the micro-batch that emitted it.  The window's state is
    dropped when it is emitted."""
    stream = counted_report_stream(lines, delay)
    log = f"{work_dir}/emitted"

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/emitted_batch={batch_id:012d}")

    run_available(stream.writeStream.outputMode("append").foreachBatch(record),
                  f"{work_dir}/checkpoint")
    schema = StructType(list(stream.schema.fields) + [StructField("emitted_batch", LongType())])
    return spark.read.schema(schema).parquet(log)


def open_windows(spark: SparkSession, work_dir: str) -> DataFrame:
    """Vehicle windows that the job of ``work_dir`` has not emitted yet, read from its state."""
    state = spark.read.format("statestore").load(f"{work_dir}/checkpoint")
    return state.select("key.car_id", F.col("key.window.start").alias("window_start"),
                        F.col("key.window.end").alias("window_end"))


def late_data_report(emitted: DataFrame, lines: DataFrame) -> DataFrame:
    """Windows as the stream emitted them beside the same windows over every
    reading.  ``readings_left_out`` counts readings that reached the job after
    their window had closed; they were silently left out of it, while still
    counting in the windows that were open when they arrived."""
    complete = W.window_avg_speed(R.valid_readings(lines)).select(
        "car_id", "window_start", F.col("readings").alias("readings_total"),
        round_half_up_2(F.col("mean_speed")).alias("complete_avg_speed"))
    return (emitted.join(complete, ["car_id", "window_start"], "left")
            .select("car_id", "window_start", "window_end",
                    F.col("readings").alias("readings_counted"), "readings_total",
                    (F.col("readings_total") - F.col("readings")).alias("readings_left_out"),
                    F.col("avg_speed").alias("streamed_avg_speed"), "complete_avg_speed"))


def start_detection(lines: DataFrame, out_dir: str, checkpoint: str,
                    trigger_interval: str = "5 minutes", delay: str = WATERMARK_DELAY):
    """Start the detection job as a long-running query.

    Every trigger commits offsets, open windows and the sink together, so
    a restart with the same ``checkpoint`` resumes without loss or repeats.
    Returns the :class:`StreamingQuery`.
    """
    alerts = alert_stream(lines, delay=delay)
    return (alerts.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger_interval).start(out_dir))
