"""Removal of repeated runs of lines, over the whole corpus.

A repeated run counts if it has ``min_lines`` lines, or ``min_words`` words, or is
the whole of its document.

The corpus is a sequence of line ids, one stretch per document.  Its suffix array
is built as far as needed: suffixes get a rank by their first line, then by their
first two, each from the ranks before, until ``min_lines`` is reached.  A rank is
the place of a class in the sorted order, so suffixes of one rank stand side by
side in the array and share at least that many lines: they are one
longest-common-prefix interval.  A longer repeated run is a row of overlapping ones
of ``min_lines``, so deeper ranks would change nothing.  Every member of an interval
but the first in corpus order is a later copy, and overlapping copies merge into
maximal runs, which are deleted.

Suffixes whose class has one member are dropped after every round, so work
shrinks to what is repeated.  A class is reduced to a count and its first member
before it is shuffled, however many members it has; the join that hands ranks
back is an equi-join whose hot keys Spark splits.

Defined cases: null texts have no lines and stay null; blank lines count as
lines; runs end with their document; rows equal in id and text are the same
document and are treated alike; which copy is first follows id, then place in the
text.  A document whose every line is a later copy keeps an empty text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tachyard.llm.tables import stored

MIN_LINES = 3
MIN_WORDS = 50
PLACE = ["doc", "line"]


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Suffixes that share ``keys`` with another, with the rank of their class."""
    classes = suffixes.groupBy(*keys).count().where("count > 1").select(*keys).orderBy(*keys)
    # Ids rise with the sorted order; they are written once so that all uses agree.
    ranks = stored(classes.withColumn("class", F.monotonically_increasing_id()), "line-ranks")
    return suffixes.join(ranks, keys).select(
        *PLACE, "n_lines", "words", "last", F.col("class").alias("rank"))


def _longer(ranked: DataFrame) -> DataFrame:
    """Each suffix with the rank of the next one, which together tell one line more."""
    later = ranked.select("doc", (F.col("line") - 1).alias("line"), F.col("rank").alias("next"),
                          F.col("last").alias("added"))
    return ranked.join(later, PLACE).withColumns({"words": F.col("words") + F.col("added"), "last": F.col("added")})


def _copies(ranked: DataFrame, depth: int, counts: Column) -> DataFrame:
    """Later copies of runs of ``depth`` lines, where ``counts`` holds: ``doc``, ``line``, ``end``."""
    first = ranked.groupBy("rank").agg(F.min(F.struct(*PLACE)).alias("first"))
    return ranked.where(counts).join(first, "rank").where(F.struct(*PLACE) != F.col("first")).select(
        *PLACE, (F.col("line") + depth).alias("end"))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of lines that occur earlier in the corpus: ``doc``, ``start``, ``n``.

    ``doc`` holds the id and the text's hash; ``start`` counts lines from 0.
    """
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("doc"),
        F.split(text_col, "\n").alias("lines"))
    lines = lines.select("doc", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("line", "text"))
    words = F.regexp_count("text", F.lit(r"\S+"))
    lines = lines.select(*PLACE, "n_lines", F.xxhash64("text").alias("id"), words.alias("words"))
    ranked = stored(_ranked(lines.withColumn("last", F.col("words")), ["id"]).distinct(), "line-suffixes")
    copies = []
    for depth in range(1, min_lines):
        long = F.col("words") >= min_words
        copies.append(_copies(ranked, depth, long | (F.col("n_lines") == depth)))
        ranked = stored(_ranked(_longer(ranked), ["rank", "next"]), "line-suffixes")
    copies = reduce(DataFrame.unionByName, copies, _copies(ranked, min_lines, F.lit(True)))
    order = Window.partitionBy("doc").orderBy("line")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("line") > reached, F.lit(True))
    runs = copies.select("doc", "line", "end", fresh.cast("int").alias("fresh")).select(
        "doc", "line", "end", F.sum("fresh").over(order).alias("run"))
    return runs.groupBy("doc", "run").agg(
        F.min("line").alias("start"), (F.max("end") - F.min("line")).alias("n")).drop("run")


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of line runs, plus ``n_lines`` and ``n_removed_lines``.

    Columns of ``docs`` that bear one of these two names are replaced.
    """
    runs = repeated_runs(docs, id_col, text_col, min_lines, min_words).groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "n"))).alias("runs"))
    rows = docs.select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("doc"),
        F.struct(*docs.columns).alias("row"))
    rows = rows.join(runs, "doc", "left").select(
        "row", F.split(F.col("row")[text_col], "\n").alias("lines"),
        F.coalesce("runs", F.array().cast("array<struct<start:int,n:int>>")).alias("runs"))
    total = F.coalesce(F.size("lines"), F.lit(0))
    removed = F.aggregate("runs", F.lit(0), lambda n, run: n + run["n"])
    # What stays lies between the end of one run and the start of the next.
    ends = F.concat(F.array(F.lit(0)), F.transform("runs", lambda run: run["start"] + run["n"]))
    starts = F.concat(F.transform("runs", lambda run: run["start"]), F.array(total))
    kept = rows.select(
        "row", "lines", total.alias("n_lines"), removed.alias("n_removed_lines"),
        F.zip_with(ends, starts, lambda a, b: F.struct(a.alias("from"), b.alias("to"))).alias("kept"))
    text = F.array_join(F.flatten(F.transform("kept", lambda span: F.slice(
        "lines", span["from"] + 1, span["to"] - span["from"]))), "\n")
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    return kept.select(
        *[(F.when(F.col("n_removed_lines") == 0, F.col("row")[c]).otherwise(text).alias(c)
           if c == text_col else F.col("row")[c].alias(c)) for c in own],
        F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.col("n_removed_lines").cast("long").alias("n_removed_lines"))
