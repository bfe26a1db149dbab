"""Alert messages: JSON encoding, typed loading, rejects and de-duplication.

The wire format is a JSON object ``{"carId", "avgSpeed", "start", "end"}``
with the window bounds as local time text.  Loading parses the text once into
a ``VARIANT`` so that JSON types can be checked (a quoted speed or a numeric id
is rejected), then extracts typed columns; a bad message loses only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.functions.timetext import parse_local_text, to_local_text

ALERT_COLUMNS = ["topic_partition", "msg_offset", "broker_time", "car_id", "avg_speed",
                 "window_start", "window_end"]
# Text that parsed as JSON is an object when its first non-blank character
# (JSON blanks: space, tab, line feed, carriage return) opens a brace.
JSON_OBJECT_START = r"^[ \t\n\r]*\{"
ALERT_REJECT_REASONS = ("null_payload", "not_json_object", "bad_car_id", "bad_avg_speed",
                        "bad_window")


def export_alerts(alerts: DataFrame, zone: str = "UTC") -> DataFrame:
    """One JSON message per alert: carId, avgSpeed, start, end, in that order.

    ``avgSpeed`` is the shortest decimal that reads back as the same double;
    ``start`` and ``end`` are local time in ``zone``.  No null message is made.
    """
    payload = F.to_json(F.struct(
        F.col("car_id").alias("carId"),
        F.col("avg_speed").alias("avgSpeed"),
        to_local_text(F.col("window_start"), zone).alias("start"),
        to_local_text(F.col("window_end"), zone).alias("end")))
    return alerts.select("car_id", "window_start", payload.alias("payload"))


# Type names ``schema_of_variant`` gives a JSON number, by size and form.
JSON_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _json_type(path: str) -> F.Column:
    """Type name of the JSON value at ``path`` of the parsed payload."""
    return F.schema_of_variant(F.try_variant_get("v", path, "variant"))


def _checked(messages: DataFrame, zone: str) -> DataFrame:
    # The parser stops after the first value.  Inside an array, followed by a mark that
    # only the whole payload can give, text after the object is noticed.
    mark = F.sha2("payload", 256)
    v = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(',"'), mark, F.lit('"]')))
    parsed = messages.select("topic_partition", "msg_offset", "broker_time", "payload",
                             v.alias("v"))
    car = F.try_variant_get("v", "$[0].carId", "string")
    car_type = _json_type("$[0].carId")
    speed_type = _json_type("$[0].avgSpeed")
    speed = F.try_variant_get("v", "$[0].avgSpeed", "double")
    start_type = _json_type("$[0].start")
    end_type = _json_type("$[0].end")
    start = parse_local_text(F.try_variant_get("v", "$[0].start", "string"), zone)
    end = parse_local_text(F.try_variant_get("v", "$[0].end", "string"), zone)
    is_number = speed_type.isin(*JSON_NUMBER_TYPES) | speed_type.startswith("DECIMAL")
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(F.coalesce(F.try_variant_get("v", "$[1]", "string") != mark, F.lit(True)) | ~F.col("payload").rlike(JSON_OBJECT_START),
              F.lit("not_json_object"))
        .when(F.coalesce(car_type, F.lit("")) != F.lit("STRING"), F.lit("bad_car_id"))
        .when(~F.coalesce(is_number, F.lit(False)) | speed.isNull(), F.lit("bad_avg_speed"))
        .when((F.coalesce(start_type, F.lit("")) != F.lit("STRING"))
              | (F.coalesce(end_type, F.lit("")) != F.lit("STRING"))
              | start.isNull() | end.isNull(), F.lit("bad_window"))
    )
    return parsed.select("topic_partition", "msg_offset", "broker_time", "payload",
                         car.alias("car_id"), speed.alias("avg_speed"),
                         start.alias("window_start"), end.alias("window_end"),
                         reason.alias("reason"))


def _rows_where(df: DataFrame, keep, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``keep`` holds, emitted through a zero-or-one
    element array instead of a filter.

    A filter on a derived column is pushed below the projection that derives
    it, which would parse every payload once per reference.  Generating the
    kept rows from the projection parses each payload once.
    """
    packed = F.filter(F.array(F.struct(*[F.col(c) for c in columns])), lambda _: keep)
    return df.select(F.inline(packed))


def ingest_alerts(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Typed alert reports; unparsable or incomplete messages are dropped.

    Speeds are not filtered: reports at or below the limit stay.
    """
    return _rows_where(_checked(messages, zone), F.col("reason").isNull(), ALERT_COLUMNS)


def alert_rejects(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Messages that cannot be loaded, with the first failing check."""
    return _rows_where(_checked(messages, zone), F.col("reason").isNotNull(),
                       ["topic_partition", "msg_offset", "broker_time", "payload", "reason"])


FEED_ORDER = ["broker_time", "topic_partition", "msg_offset"]


def feed_key(order=FEED_ORDER) -> F.Column:
    """Struct of the feed-order columns; struct comparison is lexicographic."""
    return F.struct(*[F.col(c) for c in order])


def alert_dedup(alerts: DataFrame) -> DataFrame:
    """One row per (car_id, window_start), taken from the key's first row in
    feed order.  ``min_by`` aggregates partially before the shuffle, so
    heavily repeated keys are combined map-side."""
    first = F.min_by(F.struct("window_end", "avg_speed", "broker_time"), feed_key())
    return (alerts.groupBy("car_id", "window_start").agg(first.alias("r"))
            .select("car_id", "window_start", "r.window_end", "r.avg_speed", "r.broker_time"))
