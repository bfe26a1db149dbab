"""Validation and typing of raw reading lines.

A reading line is ``vehicle,speed,acceleration,epoch_ms`` with no header and no
quoting.  The rules follow the JDK parsers the detection job uses: the line is
split at every comma with trailing empty fields dropped, the speed is a signed
32-bit integer, the acceleration a Java double literal (trimmed of control
characters and spaces), and the time a signed 64-bit count of milliseconds.
Every field is validated, including the acceleration that no result uses, in
an expression the optimizer cannot prune.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# At least four fields once trailing empty fields are dropped: three commas and
# a non-comma character somewhere after the third.
ENOUGH_FIELDS = r"(?s)^(?:[^,]*,){3}.*?[^,]"
# Integer text accepted by the JDK integer parsers: optional sign, ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Double text accepted by the JDK double parser (decimal forms): optional sign,
# then NaN, Infinity, or digits with optional point, exponent and f/F/d/D suffix.
DOUBLE_TEXT = r"^[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)\z"
# Characters up to U+0020 are trimmed from both ends of the acceleration.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# The shape of a whole valid line in one pass: any id, an integer speed, a
# double acceleration padded with characters up to U+0020, an integer time,
# then the end of the line or further fields.  Range limits are checked by the
# casts.
VALID_LINE = (r"^[^,]*,[+-]?[0-9]+,[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
              r"(?:[eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*,[+-]?[0-9]+(?:,|\z)")

# The first and last millisecond for which 64-bit microseconds hold the bounds of every
# detection window that Spark tries for it (5 s long, on a 2 s grid).
FIRST_EVENT_MS = -9_223_372_036_850_000
LAST_EVENT_MS = 9_223_372_036_849_999
REJECT_REASONS = ("null_line", "too_few_fields", "bad_speed", "bad_acceleration", "bad_time")


def event_timestamp(event_ms: Column) -> Column:
    """The event time; null for the few 64-bit values beyond a timestamp's range."""
    return F.when(event_ms.between(FIRST_EVENT_MS, LAST_EVENT_MS), F.timestamp_millis(event_ms))


def field(line: Column, index: int) -> Column:
    """Field ``index`` (from 0) of a comma-separated line, or the last field
    when the line has fewer commas; a cheap string slice with no array."""
    head = F.substring_index(line, ",", index + 1)
    return head if index == 0 else F.substring_index(head, ",", -1)


def valid_line_fields(line: Column) -> tuple[Column, dict[str, Column]]:
    """Fast path for valid lines: one anchored regular expression for the
    shape of the line, plus the integer range checks of two casts.

    Returns ``(is_valid, fields)``; ``fields`` are meaningful where valid.
    The condition is equivalent to ``reading_fields(line)["reason"] IS NULL``:
    a double literal that matches the expression always parses.
    """
    speed = field(line, 1).try_cast("int")
    event_ms = field(line, 3).try_cast("bigint")
    valid = line.rlike(VALID_LINE) & speed.isNotNull() & event_ms.isNotNull()
    accel = F.regexp_replace(field(line, 2), EDGE_CONTROL, "").try_cast("double")
    return F.coalesce(valid, F.lit(False)), {
        "car_id": field(line, 0), "speed": speed, "acceleration": accel, "event_ms": event_ms}


def reading_fields(line: Column) -> dict[str, Column]:
    """Typed candidate values and the first failing check of a raw line.

    Returns expressions for ``car_id``, ``speed``, ``acceleration``,
    ``event_ms`` and ``reason`` (null for a valid line).
    """
    parts = F.split(line, ",", -1)
    speed_text = F.get(parts, 1)
    accel_text = F.regexp_replace(F.get(parts, 2), EDGE_CONTROL, "")
    time_text = F.get(parts, 3)

    speed = F.when(speed_text.rlike(INTEGER_TEXT), speed_text.try_cast("int"))
    accel = F.when(accel_text.rlike(DOUBLE_TEXT), accel_text.try_cast("double"))
    event_ms = F.when(time_text.rlike(INTEGER_TEXT), time_text.try_cast("bigint"))

    reason = (
        F.when(line.isNull(), F.lit("null_line"))
        .when(~line.rlike(ENOUGH_FIELDS), F.lit("too_few_fields"))
        .when(speed.isNull(), F.lit("bad_speed"))
        .when(accel.isNull(), F.lit("bad_acceleration"))
        .when(event_ms.isNull(), F.lit("bad_time"))
    )
    return {
        "car_id": F.get(parts, 0),
        "speed": speed,
        "acceleration": accel,
        "event_ms": event_ms,
        "reason": reason,
    }
