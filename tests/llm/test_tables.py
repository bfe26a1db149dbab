"""Intermediate tables on shared storage."""

import time

from tachyard.llm.tables import stored


def _shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    rows = spark.range(1000).repartition(3)
    assert stored(rows, "numbers").count() == 1000
    wait_until = time.time() + 20
    while (left := {f for f in _shuffle_files(spark) - before if f.endswith("data")}) and time.time() < wait_until:
        time.sleep(0.2)
    # The count has a shuffle of its own, of one row a task.
    assert len({f.split("_")[1] for f in left}) <= 1
