"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_2(mean: Column) -> Column:
    """Two-decimal rounding as ``Math.round(x * 100) / 100.0``.

    ``floor(x * 100 + 0.5) / 100`` in doubles: exact ties go up (100.125 ->
    100.13, -0.125 -> -0.12) and 128.075, stored just below, gives 128.07.
    Spark's ``round`` rounds the decimal expansion instead and differs.
    """
    return (F.floor(mean * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0))


def percent_text(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` with two decimals and a percent sign, or null
    when ``whole`` is zero."""
    ratio = part.cast("double") / whole.cast("double") * F.lit(100.0)
    return F.when(whole > 0, F.format_string("%.2f%%", ratio))
