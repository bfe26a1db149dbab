"""Event-time windows over typed readings and the reports built from them.

Windows are half-open ``[s, s + size)`` with ``s`` a whole multiple of the
slide since the epoch.  ``window()`` expands each reading into the
``ceil(size / slide)`` candidate windows and filters them in one code-generated
stage; the aggregate then runs as a partial (map-side) and final hash
aggregate around a single exchange on ``(car_id, window)``, so a vehicle that
sends a large share of all readings is still spread over many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.functions.numeric import round_half_up_2

WINDOW_SIZE = "5 seconds"
WINDOW_SLIDE = "2 seconds"
SPEED_LIMIT = 100.0


def window_column(size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE):
    """The ``window`` struct of ``event_time`` (tumbling when slide == size)."""
    if slide is None or slide == size:
        return F.window("event_time", size)
    return F.window("event_time", size, slide)


_window = window_column


def sliding_windows(readings: DataFrame, size: str = WINDOW_SIZE,
                    slide: str = WINDOW_SLIDE) -> DataFrame:
    """One row per (reading, window) with window_start <= event_time < window_end."""
    return (readings
            .select("topic_partition", "msg_offset", "car_id", "speed", "event_time",
                    _window(size, slide).alias("window"))
            .select("topic_partition", "msg_offset", "car_id", "speed", "event_time",
                    F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end")))


def window_avg_speed(readings: DataFrame, size: str = WINDOW_SIZE,
                     slide: str = WINDOW_SLIDE) -> DataFrame:
    """Unweighted mean speed and reading count per vehicle and window.

    The mean is ``sum / count`` in doubles, as an incremental (sum, count)
    accumulator computes it; repeated records count each time.
    """
    return (readings
            .groupBy("car_id", _window(size, slide).alias("window"))
            .agg(F.avg("speed").alias("mean_speed"), F.count(F.lit(1)).alias("readings"))
            .select("car_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "mean_speed", "readings"))


def window_report(window_means: DataFrame) -> DataFrame:
    """Vehicle, mean rounded half-up to two decimals, window start and end."""
    return window_means.select(
        "car_id", round_half_up_2(F.col("mean_speed")).alias("avg_speed"),
        "window_start", "window_end")


def overspeed_filter(reports: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """Reports whose rounded mean is strictly above ``limit``.  Overlapping
    windows of one vehicle stay separate rows."""
    return reports.where(F.col("avg_speed") > F.lit(float(limit)))


def reports(readings: DataFrame, size: str = WINDOW_SIZE,
            slide: str = WINDOW_SLIDE) -> DataFrame:
    """All vehicle-window reports of typed readings (no speed filter)."""
    return window_report(window_avg_speed(readings, size, slide))


def overspeed_alerts(readings: DataFrame, size: str = WINDOW_SIZE,
                     slide: str = WINDOW_SLIDE, limit: float = SPEED_LIMIT) -> DataFrame:
    """Alerts: reports above the limit, rounding applied before the filter."""
    return overspeed_filter(reports(readings, size, slide), limit)
