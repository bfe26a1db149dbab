"""Bounded, balanced samples of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MAX_CHARS = 200_000  # longer documents are not sampled, so that a sample fits in memory


def remainder(id_col: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    folds: int, held_out: int, id_col: str = "doc_id") -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` documents of either class.

    Documents of the held-out fold, and null ids or labels, are never taken.  The
    rest are taken in the order of their id's hash, and texts of more than ``MAX_CHARS``
    characters are then left out.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()
                          & (remainder(id_col, folds) != held_out))
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label).alias("label")))
    chosen = [known.where(F.col("label") == kind).orderBy(F.xxhash64("id"), "id").limit(per_class)
              for kind in (0, 1)]
    short = F.length(F.coalesce("text", F.lit(""))) <= MAX_CHARS
    return docs.select(F.col(id_col).alias("id"), F.col("text")).where(short).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("id", "text", "label")
