"""Per-report labels for the dashboard: status, chart bands, gauge zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.functions import labels as L
from tachyard.functions.timetext import to_local_text

SPEED_LIMIT = 100.0


def speed_status(alerts: DataFrame, limit: float = SPEED_LIMIT, zone: str = "UTC") -> DataFrame:
    """``overspeed`` above the limit, else ``normal``, with the status message
    ``'<start> - <end> 超速'`` or the normal-driving message."""
    st = L.status(F.col("avg_speed"), limit)
    msg = F.when(st == F.lit(L.OVERSPEED), F.concat(
        to_local_text(F.col("window_start"), zone), F.lit(" - "),
        to_local_text(F.col("window_end"), zone), F.lit(L.OVERSPEED_SUFFIX))
    ).otherwise(F.lit(L.NORMAL_MESSAGE))
    return alerts.select("topic_partition", "msg_offset", "car_id", "avg_speed",
                         st.alias("status"), msg.alias("message"))


def speed_bands(alerts: DataFrame, bands=L.CHART_BANDS) -> DataFrame:
    return alerts.select("topic_partition", "msg_offset", "car_id", "avg_speed",
                         L.band(F.col("avg_speed"), bands).alias("band"))


def gauge_zones(alerts: DataFrame, dial_max: float = L.GAUGE_MAX,
                red_fraction: float = L.GAUGE_RED_FRACTION) -> DataFrame:
    return alerts.select("topic_partition", "msg_offset", "car_id", "avg_speed",
                         L.gauge_zone(F.col("avg_speed"), dial_max, red_fraction).alias("zone"))


def speed_band_counts(reports: DataFrame, bands=L.CHART_BANDS) -> DataFrame:
    """Reports per chart band, the null band (no band) included."""
    return (reports.select(L.band(F.col("avg_speed"), bands).alias("band"))
            .groupBy("band").agg(F.count(F.lit(1)).alias("reports")))
