"""Hard negatives for contrastive training, mined by exact integer inner products.

For every anchor, the rows of its own label with the highest scores are its positives.  For
each positive, the hard negatives are the best rows of other labels whose score lies in a
window below the positive's: close, but not so close that they may be positives themselves.

Anchors and candidates are dealt into tiles, and all anchors meet all candidates tile by
tile.  The scores of a tile are one matrix product, computed with Strassen's recursion on
64-bit integers, so they are exact and any order of tiles gives the same result.  A tile
returns its best few rows per anchor, and these short lists are merged: first for the
positives, then, in a second pass, for the windows that the positives define.

Defined cases: rows without an id or a label, and those whose vector is null or has a null or
non-finite component, take no part.  Shorter vectors are filled up with zeros.  Scores must
fit in 64 bits.  Repeated ids stay separate candidates, but a row is never a positive of an
anchor with its own id.  Equal scores are ordered by id.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tachyard.llm.tables import stored
from tachyard.llm.vectors import is_finite, stack

POSITIVES = 5
NEGATIVES = 3
# Negatives score from this to that percentage of their positive's score.
WINDOW_PERCENT = (50, 95)
SCALE = 256
TILE_ANCHORS = 1024
TILE_CANDIDATES = 4096
# Products with a side of at most this length are multiplied directly.
LEAF = 32
NOTHING = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for 64-bit integers with seven half-sized products instead of eight.

    Odd sides are filled up with a line of zeros.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    both = product(a11 + a22, b11 + b22)
    left_2, right_1 = product(a21 + a22, b11), product(a11, b12 - b22)
    right_2, left_1 = product(a22, b21 - b11), product(a11 + a12, b22)
    low, high = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    whole = np.empty((2 * m, 2 * n), np.int64)
    whole[:m, :n] = both + right_2 - left_1 + high
    whole[:m, n:] = right_1 + left_1
    whole[m:, :n] = left_2 + right_2
    whole[m:, n:] = both - left_2 + right_1 + low
    return whole[:rows, :columns]


def best(scores: np.ndarray, allowed: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``number`` highest allowed scores of each row, the first of equals."""
    left = np.where(allowed, scores, NOTHING)
    rows, found = np.arange(len(left)), []
    for _ in range(min(number, left.shape[1])):
        column = left.argmax(1)
        some = left[rows, column] > NOTHING
        found.append((rows[some], column[some]))
        left[rows, column] = NOTHING
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (rows[:0], rows[:0])


def _over_tiles(anchors: DataFrame, rows: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """What ``pick`` takes from the scores of each tile of anchors and candidates."""
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    parts = [max(1, math.ceil(side.count() / size)) for side, size in (
        (anchors, TILE_ANCHORS), (rows, TILE_CANDIDATES))]
    tile = ["anchor_part", "part"]
    sides = []
    for side, own, other in ((anchors, 0, 1), (rows, 1, 0)):
        # New names for the columns: both sides come from one table.
        side = side.select(*[F.col(name).alias(name) for name in side.columns])
        sides.append(side.withColumn(tile[own], F.pmod(F.xxhash64("id"), F.lit(parts[own])).cast("int"))
                     .withColumn(tile[other], F.explode(F.sequence(F.lit(0), F.lit(parts[other] - 1))))
                     .groupBy(*tile))

    def compare(held: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("id", ignore_index=True)
        a, b = (np.floor(SCALE * stack(side["vector"], width)).astype(np.int64) for side in (held, candidates))
        return pick(held, candidates, product(a, b.T))
    return sides[0].cogroup(sides[1]).applyInPandas(compare, schema)


def _positives(held: pd.DataFrame, candidates: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
    ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
    same = (held["label"].to_numpy()[:, None] == labels) & (held["id"].to_numpy()[:, None] != ids)
    row, column = best(scores, same, POSITIVES)
    return pd.DataFrame({"anchor_id": held["id"].to_numpy()[row], "positive_id": ids[column],
                         "positive_score": scores[row, column]})


def _negatives(held: pd.DataFrame, candidates: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
    ids, others = candidates["id"].to_numpy(), held["label"].to_numpy()[:, None] != candidates["label"].to_numpy()
    low, high = WINDOW_PERCENT
    parts = []
    for rank in range(int(held["positives"].map(len).max()) if len(held) else 0):
        rows = np.flatnonzero(held["positives"].map(len) > rank)
        positive = np.array([held["positives"].iloc[k][rank] for k in rows], np.int64)
        least, most = -(-positive * low // 100), positive * high // 100
        near = scores[rows]
        row, column = best(near, others[rows] & (near >= least[:, None]) & (near <= most[:, None]), NEGATIVES)
        parts.append(pd.DataFrame({
            "anchor_id": held["id"].to_numpy()[rows[row]], "positive_score": positive[row],
            "negative_id": ids[column], "negative_score": near[row, column]}))
    return pd.concat(parts) if parts else pd.DataFrame(
        columns=["anchor_id", "positive_score", "negative_id", "negative_score"])


def _merged(found: DataFrame, keys: list[str], side: str, number: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{side}_score"), f"{side}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on them.
    """
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding"))
    rows = stored(usable.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"),
                                F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "candidates")
    anchors, rows = rows.where("anchor").drop("anchor").dropDuplicates(["id"]), rows.drop("anchor")
    found = _over_tiles(anchors, rows, _positives, "anchor_id long, positive_id long, positive_score long")
    positives = stored(_merged(found, ["anchor_id"], "positive", POSITIVES).drop("rank"), "positives")
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_set("positive_score").alias("positives"))
    found = _over_tiles(anchors.join(windows, "id"), rows, _negatives,
                        "anchor_id long, positive_score long, negative_id long, negative_score long")
    negatives = _merged(found, ["anchor_id", "positive_score"], "negative", NEGATIVES)
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
