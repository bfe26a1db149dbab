"""Readers of the corpus tables and lineage cuts on shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tachyard.session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Spark deletes the shuffle files of a finished write at once where this is set, otherwise
# only when the driver happens to collect garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(rows: DataFrame, path: str) -> None:
    conf = rows.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)


# Folders written while :func:`settled` makes its table, one list for each call under way.
_made: list[list[str]] = []


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once to the session's shared folder and read them back.

    Later stages start from the files, so a lost executor repeats only its
    own part, and Spark knows the table's size when it plans a join.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, name)
    if _made:
        _made[-1].append(folder)
    _write(rows, f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def settled(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the table that ``make`` returns, and delete those that it stored on the way."""
    _made.append([])
    try:
        rows = make()
    finally:
        folders = _made.pop()
    result = stored(rows, name)
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result
