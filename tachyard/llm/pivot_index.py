"""Near-duplicate vectors through a pivot-permutation index.

Pivots are reference points taken from the data.  A vector is described by its ``NEAREST``
pivots in order of nearness; vectors that point the same way share most of them.

1. Equal vectors become one.
2. Pivots are fitted on a bounded sample: of ``SAMPLE`` x as many vectors, those that lie close
   to one chosen before are passed over.  Their number grows with the square root of the
   table, up to ``MOST_PIVOTS``, so that the lists stay short.
3. Every vector is entered into the inverted lists of its pivots.  Two vectors that share
   ``SHARED`` pivots meet in the list of their first common one, so the last few lists of a
   vector are not needed.
4. Within a list, in blocks of at most ``BLOCK`` vectors, the shared pivots of all pairs are
   counted as a matrix product.  Pairs with enough of them are verified by their cosine.
   A block returns the number of links of each vector and a spanning forest, never all pairs.

Defined cases: vectors that are null, zero or hold null or non-finite components link with
nothing, nor do rows without an id.  Shorter vectors are filled up with zeros.  Rows that
share an id share their links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.llm.blocks import forest, in_blocks, may_meet
from tachyard.llm.components import components
from tachyard.llm.tables import stored
from tachyard.llm.vectors import is_finite, stack

COSINE = 0.95
NEAREST = 8
SHARED = 3
MOST_PIVOTS = 8192
SAMPLE = 2
APART = 0.8
BLOCK = 2000


def unit(vectors, width: int) -> np.ndarray:
    rows = stack(vectors, width)
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, number: int) -> np.ndarray:
    """Up to ``number`` vectors of the sample, none close to one before it.

    A crowd of near copies would otherwise hold many pivots, and its members would not
    agree on the nearest.
    """
    chosen = np.empty((min(number, len(sample)), sample.shape[1]))
    count = 0
    for vector in sample:
        if count < len(chosen) and (chosen[:count] @ vector < APART).all():
            chosen[count] = vector
            count += 1
    return chosen[:count]


def _described(vectors: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    """``vectors`` with ``pivots``, the numbers of the nearest pivots in order."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start:start + BLOCK]
                near = unit(part["vector"], width) @ shared.value.T
                few = min(NEAREST, near.shape[1])
                top = np.argpartition(-near, few - 1, axis=1)[:, :few]
                order = np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable")
                yield part.assign(pivots=list(np.take_along_axis(top, order, 1).astype(np.int32)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(describe, f"{schema}, pivots array<int>")


def _links(width: int, enough: int):
    """The comparison of one block of an inverted list."""
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        pivots = np.stack(block["pivots"])
        names, at = np.unique(pivots, return_inverse=True)
        # A pivot before this list's in number weighs more than all shared pivots together:
        # such a pair has met already.
        weight = np.where(names < block["pivot"].iloc[0], 2 * NEAREST, 1)
        held = np.zeros((len(block), len(names)), np.float32)
        held[np.arange(len(block))[:, None], at.reshape(pivots.shape)] = np.sqrt(weight)[at.reshape(pivots.shape)]
        shared = np.rint(held @ held.T)
        linked = (shared >= enough) & (shared < 2 * NEAREST) & may_meet(block["part"].to_numpy())
        some = np.flatnonzero(linked.any(1))
        linked = linked[np.ix_(some, some)]
        vectors, ids = unit(block["vector"].iloc[some], width), block["id"].to_numpy()[some]
        linked &= vectors @ vectors.T >= COSINE
        degrees = linked @ block["copies"].to_numpy()[some]
        pairs = np.array(list(forest(linked)), int).reshape(-1, 2)
        return pd.DataFrame({
            "a": np.concatenate([ids[degrees > 0], ids[pairs[:, 0]]]),
            "b": pd.array([*[None] * int((degrees > 0).sum()), *ids[pairs[:, 1]]], "Int64"),
            "links": np.concatenate([degrees[degrees > 0], np.zeros(len(pairs), int)])})
    return compare


def near_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row with an ``embedding``."""
    usable = F.col("vec_id").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    key = F.when(usable, F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))
    keyed = rows.select("vec_id", "embedding", key.alias("key"))
    different = stored(keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector")), "vectors")
    count, width = different.agg(F.count("*"), F.max(F.size("vector"))).first()
    number = min(MOST_PIVOTS, 4 * math.isqrt(count) + NEAREST)
    sample = different.select("vector").orderBy(F.xxhash64(F.lit(2), "vector")).limit(SAMPLE * number).toPandas()
    pivots = choose_pivots(unit(sample["vector"], width or 0), number)
    # With very few pivots even vectors far apart share them all; none may be missed then.
    enough = min(SHARED, len(pivots))
    described = _described(different.select("id", "copies", "vector"), pivots, width or 0)
    lists = F.slice(F.array_sort("pivots"), 1, max(1, NEAREST - enough + 1))
    posted = stored(described.withColumn("pivot", F.explode(lists)), "inverted-lists")
    found = stored(in_blocks(posted, ["pivot"], BLOCK).groupBy("pivot", "i", "j").applyInPandas(
        _links(width or 0, enough), "a long, b long, links long"), "vector-links")
    degrees = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = components(found.where("b is not null").select("a", "b")).withColumnsRenamed({"node": "id"})
    linked = different.select("key", "id", "copies").join(degrees, "id", "left").join(joined, "id", "left").where(
        "copies > 1 or links is not null").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "key").join(stored(linked, "linked-vectors"), "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
