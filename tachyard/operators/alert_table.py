"""A lasting table of speeding alerts that a nightly job brings up to date.

Each run reads only the records that the broker received on its day.  Delayed readings can
belong to windows of earlier days, so the job keeps the sum and number of speeds of every
window and adds the new ones to them.  Where the mean then gives another alert than before,
the run writes down the change.

Both tables are divided by the day of the windows and by the run.  A run reads only the
days that its readings touch, and only what earlier runs wrote, and replaces its own
division.  So it can be repeated, also after it failed half-way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.functions.numeric import round_half_up_2
from tachyard.operators import readings as R
from tachyard.operators import windows as W
from tachyard.sources.sinks import read_if_there, read_parts, replace_parts

KEY = ["car_id", "window_start", "window_end"]
SUMS = "car_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, speeds BIGINT, readings BIGINT, run_on DATE"
CHANGES = ("car_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, avg_speed DOUBLE, added_on DATE, "
           "changed_on DATE, run_on DATE")
DIVIDED_BY = ["window_day", "run_on"]


def _newest(changes: DataFrame) -> DataFrame:
    """The last change of each window; its ``avg_speed`` is null if the alert was withdrawn."""
    return changes.groupBy(*KEY).agg(
        F.max_by(F.struct("avg_speed", "added_on", "changed_on"), "run_on").alias("alert")).select(*KEY, "alert.*")


class AlertTable:
    """The alerts over all readings loaded so far, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, limit: float = W.SPEED_LIMIT):
        self.spark, self.root, self.limit = spark, root.rstrip("/"), float(limit)

    def _write(self, rows: DataFrame, table: str, day: dt.date) -> None:
        divided = rows.withColumns({"window_day": F.to_date("window_start"), "run_on": F.lit(day)})
        # Rebalanced, a busy day is written by many tasks, and ``rows`` are worked out only once.
        replace_parts(divided.hint("rebalance", F.col("window_day")), f"{self.root}/{table}", DIVIDED_BY)

    def _earlier(self, table: str, schema: str, days: list[str], run: dt.date) -> DataFrame:
        return read_parts(self.spark, f"{self.root}/{table}", "window_day", days, schema).where(
            F.col("run_on") < F.lit(run))

    def load(self, lines: DataFrame, day: dt.date) -> None:
        """Add the records that the broker received on ``day``; runs go by ascending day."""
        of_day = lines.where((F.col("broker_time") >= F.lit(day).cast("timestamp"))
                             & (F.col("broker_time") < F.lit(day + dt.timedelta(days=1)).cast("timestamp")))
        sums = R.valid_readings(of_day).groupBy("car_id", W.window_column().alias("window")).agg(
            F.sum("speed").alias("speeds"), F.count("*").alias("readings")).select(
            "car_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "speeds", "readings").persist()
        try:
            days = [row[0] for row in sums.select(F.to_date("window_start").cast("string")).distinct().collect()]
            self._write(sums, "sums", day)
            before = self._earlier("sums", SUMS, days, day).drop("run_on").withColumn("new", F.lit(False))
            totals = sums.withColumn("new", F.lit(True)).unionByName(before).groupBy(*KEY).agg(
                F.sum("speeds").alias("speeds"), F.sum("readings").alias("readings"),
                F.bool_or("new").alias("new")).where("new")
            mean = round_half_up_2(F.col("speeds").cast("double") / F.col("readings"))
            alerts = totals.select(*KEY, F.when(mean > self.limit, mean).alias("speed"))
            known = _newest(self._earlier("changes", CHANGES, days, day))
            changed = alerts.join(known, KEY, "left").where(~F.col("speed").eqNullSafe(F.col("avg_speed")))
            stays = F.col("speed").isNotNull() & F.col("avg_speed").isNotNull()
            self._write(changed.select(
                *KEY, F.col("speed").alias("avg_speed"),
                F.when(stays, F.col("added_on")).otherwise(F.lit(day)).alias("added_on"),
                F.lit(day).alias("changed_on")), "changes", day)
        finally:
            sums.unpersist()

    def read(self) -> DataFrame:
        """One row per alert, with the run that added it and the last one that changed it."""
        found = read_if_there(self.spark.read.schema(CHANGES).parquet, f"{self.root}/changes")
        changes = self.spark.createDataFrame([], CHANGES) if found is None else found
        return _newest(changes).where("avg_speed is not null").select(
            "car_id", "avg_speed", "window_start", "window_end", "added_on", "changed_on")


def load_all(lines: DataFrame, root: str) -> AlertTable:
    """Build the table from a stored topic, one run for each day on which it received records."""
    table = AlertTable(lines.sparkSession, root)
    days = lines.select(F.to_date("broker_time").alias("day")).where("day is not null").distinct()
    for (day,) in sorted(days.collect()):
        table.load(lines, day)
    return table
