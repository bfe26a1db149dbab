"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.llm.tables import stored

# Edges that a task connects at once, at most.
TASK_EDGES = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """The edges from every node to the least one that these edges connect it with."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while (apart := least[a] != least[b]).any():
        a, b = least[a[apart]], least[b[apart]]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (further := least[least]).tobytes() != least.tobytes():
            least = further
    moved = least != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[moved], "b": nodes[least[moved]]})


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for batch in batches:
        if size + len(batch) > TASK_EDGES and held:
            yield stars(*pd.concat(held).to_numpy().T)
            held, size = [], 0
        held.append(batch)
        size += len(batch)
    if held:
        yield stars(*pd.concat(held).to_numpy().T)


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of every node at the least node around it.

    With ``larger`` those above the node are moved, otherwise the node itself and those
    below it.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn(
        "least", F.least("a", "least"))
    moved = around.join(least, "a").select("a", "b", "least")
    if larger:
        found = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return found.where("a != b").distinct()


def _labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` of stars around the least nodes."""
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node with an edge.

    ``edges`` has columns ``a`` and ``b``.  Every task first turns its own edges into stars
    around their least nodes, which settles a graph of up to ``TASK_EDGES`` edges.  The stars
    of several tasks are joined by alternating two rules until nothing changes, a logarithmic
    number of rounds in practice.  Every round is written, so a lost executor repeats only
    that round.
    """
    edges = stored(edges.where("a != b").distinct(), "graph")
    tasks = -(-edges.count() // TASK_EDGES)
    edges = stored(edges.coalesce(max(tasks, 1)).mapInPandas(_stars, "a long, b long"), "graph")
    if tasks <= 1:
        return _labels(edges)
    size = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    state = edges.agg(size).first()
    while True:
        edges = stored(_to_least(_to_least(edges, True), False), "graph")
        before, state = state, edges.agg(size).first()
        if state == before:
            return _labels(edges)
