"""Timestamps as the local-time text of ``java.sql.Timestamp.toString``.

Text looks like ``2024-01-01 00:00:05.0``: date, time, and a fraction with
trailing zeros removed but at least one digit.  The zone is a parameter; the
conversions go through ``convert_timezone`` so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with an optional fraction of 1 to 9 digits.
WINDOW_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?$"


# The epoch as a timestamp without time zone.
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ, computed from
    its epoch microseconds so that no session time zone is involved."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def to_local_text(ts: Column, zone: str = "UTC") -> Column:
    """Format an instant as local time in ``zone``, JDK timestamp style.

    The text comes from casting a zone-free local time to string, which
    prints the fraction without trailing zeros; a whole second gets ``.0``.
    (``date_format`` would reinterpret the local time in the session zone.)
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), _utc_wall_clock(ts))
    text = local.cast("string")
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))


def parse_local_text(text: Column, zone: str = "UTC") -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss[.f{1,9}]`` as local time in ``zone``.

    The zone id is appended to the text and parsed with it, so the instant
    does not depend on the session time zone.  Other forms, and impossible
    dates, give null; fractions beyond microseconds are truncated.
    """
    zoned = F.concat(text, F.lit(" " + zone))
    parsed = F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS] VV"))
    return F.when(text.rlike(WINDOW_TEXT), parsed)
