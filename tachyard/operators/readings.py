"""Raw reading lines to typed readings, rejects and de-duplicated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.functions.parsing import event_timestamp, reading_fields, valid_line_fields


def valid_readings(lines: DataFrame, keep_broker_time: bool = False) -> DataFrame:
    """Typed readings of the valid lines; invalid lines are left out.

    Repeated records stay.  Event time comes from the line, never from the
    broker's append time (which ``keep_broker_time`` carries along as the
    arrival time, for lateness analysis).
    """
    valid, f = valid_line_fields(F.col("line"))
    arrival = [F.col("broker_time")] if keep_broker_time else []
    return (lines.where(valid)
            .select("topic_partition", "msg_offset", *arrival, f["car_id"].alias("car_id"),
                    f["speed"].alias("speed"), f["acceleration"].alias("acceleration"),
                    event_timestamp(f["event_ms"]).alias("event_time")))


def ingest_telemetry(lines: DataFrame) -> DataFrame:
    """Typed readings, failing the whole job on the first invalid line.

    The validity check sits in a filter, which column pruning cannot remove,
    so the unused acceleration field is still validated.
    """
    valid, f = valid_line_fields(F.col("line"))
    reason = reading_fields(F.col("line"))["reason"]
    checked = lines.where(
        F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid reading line ("), reason,
                                   F.lit(") at partition "),
                                   F.col("topic_partition").cast("string"),
                                   F.lit(" offset "), F.col("msg_offset").cast("string")))))
    return checked.select(f["car_id"].alias("car_id"), f["speed"].alias("speed"),
                          f["acceleration"].alias("acceleration"),
                          event_timestamp(f["event_ms"]).alias("event_time"))


def parse_readings(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed readings of raw lines.  ``on_error="fail"`` (the default) fails
    the job on the first invalid line; ``"drop"`` leaves invalid lines out
    (see :func:`reading_rejects` for the quarantine of those lines)."""
    if on_error == "fail":
        return ingest_telemetry(lines)
    if on_error == "drop":
        return valid_readings(lines).drop("topic_partition", "msg_offset")
    raise ValueError("on_error must be 'fail' or 'drop'")


def reading_rejects(lines: DataFrame) -> DataFrame:
    """Records whose line is invalid, with the first failing check.

    The cheap validity test runs on every record; the field-by-field
    classification only on the records that fail it.
    """
    valid, _ = valid_line_fields(F.col("line"))
    reason = reading_fields(F.col("line"))["reason"]
    return lines.where(~valid).select("topic_partition", "msg_offset", "broker_time", "line",
                                      reason.alias("reason"))


def reject_reason_counts(lines: DataFrame) -> DataFrame:
    """Rejected records per reason (map-side partial counts, one small shuffle)."""
    return reading_rejects(lines).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def reading_dedup(lines: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset): records read twice after a
    restart are equal in every column, so any copy is the row.

    Because the copies are equal, a distinct over the whole record gives the
    same rows as de-duplicating on the key, and it runs as a hash aggregate
    (``dropDuplicates`` keeps string columns in its buffer and sorts twice).
    """
    return lines.distinct()
