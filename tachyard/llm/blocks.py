"""Comparing all members of groups in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tachyard.llm.tables import stored


def in_blocks(members: DataFrame, group: list[str], most: int, weight: Column | None = None) -> DataFrame:
    """Deal the members of each group into blocks in which every two of them meet once.

    Adds ``i``, ``j`` and ``part``.  A group whose members weigh up to ``most`` together is one
    block.  A larger one is cut into parts; block ``i, i`` is one part, and block ``i, j`` holds two parts, of
    which only members of different parts are to be compared.  ``members`` needs an ``id``.
    Groups of one member are left out.
    """
    sizes = stored(members.groupBy(*group).agg(F.count("*").alias("members"), F.sum(F.lit(1) if weight is None else weight).alias("size")).where(
        "members > 1").drop("members"), "group-sizes")
    parts = F.when(F.col("size") <= most, 1).otherwise(F.ceil(F.col("size") * 2 / most)).cast("int")
    dealt = members.join(sizes, group).withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return dealt.withColumn("other", other).withColumns({
        "i": F.least("part", "other"), "j": F.greatest("part", "other")}).drop("size", "parts", "other")


def ragged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``starts`` to ``ends``, each with the index of its range."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of sorted batches again, cut only where a group of equal ``keys`` ends."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if held and len(batch) and (held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any():
            yield pd.concat(held, ignore_index=True)
            held = []
        last = (batch[keys] == batch[keys].iloc[-1:].to_numpy()).all(axis=1) if len(batch) else np.ones(0, bool)
        if not last.all():
            yield pd.concat([*held, batch[~last]], ignore_index=True)
            held = []
        held.append(batch[last])
    if held:
        yield pd.concat(held, ignore_index=True)


def may_meet(part: np.ndarray) -> np.ndarray:
    """Which members of a block are compared, as a matrix."""
    meet = part[:, None] != part if part.min() != part.max() else np.ones((len(part), len(part)), bool)
    np.fill_diagonal(meet, False)
    return meet


def forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Enough of the links in a symmetric matrix to connect all that are linked."""
    left = linked.any(1)
    while left.any():
        wave = [int(left.argmax())]
        left[wave[0]] = False
        while wave:
            node = wave.pop()
            near = np.flatnonzero(linked[node] & left)
            left[near] = False
            yield from ((node, int(other)) for other in near)
            wave += near.tolist()
