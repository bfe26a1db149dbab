"""Typed tables as temporary views, for analysts who query with ``spark.sql``.

The views are lazy plans over the data folder, so SQL over them is optimised
together with the parsing (pruning, pushdown, partial aggregation) exactly as
the DataFrame jobs are.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tachyard.operators import alerts as A
from tachyard.operators import readings as R
from tachyard.operators import windows as W
from tachyard.sources import tables

VIEW_NAMES = ("readings", "reading_rejects", "window_reports", "alerts", "alert_rejects",
              "fleet_roster")


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Register the typed views of ``data_dir``; returns their names."""
    lines = tables.reading_lines(spark, data_dir)
    messages = tables.alert_messages(spark, data_dir)
    readings = R.valid_readings(lines)
    frames = {
        "readings": readings,
        "reading_rejects": R.reading_rejects(lines),
        "window_reports": W.reports(readings),
        "alerts": A.ingest_alerts(messages),
        "alert_rejects": A.alert_rejects(messages),
        "fleet_roster": tables.fleet_roster(spark, data_dir),
    }
    names = []
    for name, frame in frames.items():
        frame.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
