"""Removal of passages that occur earlier in the corpus, word by word.

A window is ``WINDOW`` consecutive words of one document.  Every word covered by a window
whose words also start earlier (a smaller id, or the same document further up) is removed.

Repeats are found with compressed indexes, one per shard.  Equal windows must meet in a
shard, so text is routed by anchors: the anchor of a window is the run of ``GRAM`` words in
it with the least hash, which equal windows share.  Consecutive windows with one anchor
form a segment.

1. Anchors are counted, and only segments whose anchor occurs twice or more are kept.
2. Equal segments become one, with their earliest place.
3. Each shard builds an FM-index of its segments and streams their windows through backward
   search, one step a word.  The suffix interval of a window gives its earliest place.
4. An anchor with more than ``SHARD_SEGMENTS`` different segments is split over several
   shards, and the earliest places of its windows are then reduced over shards.
5. Places go back to all segments equal to the one indexed, and from there to documents.

The words of all segments take more room than the texts.  Steps 2 to 4 therefore shuffle them
in ``PASSES`` parts, divided by anchor, and each part's shuffle files go before the next part.

Defined cases: null and empty texts have no words; texts shorter than a window keep all
words; of rows equal in id and text, neither is earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.llm.byte_words import blocks, mix, word_hashes
from tachyard.llm.tables import settled, stored
from tachyard.llm.word_index import WordIndex

WINDOW = 20
GRAM = 4
SHARD_SEGMENTS = 50_000
INDEX_WORDS = 300_000
PASSES = 2


def segments(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and last window of each segment, as places in ``words``."""
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    grams = words[:len(words) - GRAM + 1].copy()
    for k in range(1, GRAM):
        grams = mix(grams * np.uint64(3) + words[k:len(words) - GRAM + 1 + k])
    view = sliding_window_view(grams, WINDOW - GRAM + 1)
    at = np.arange(len(view)) + view.argmin(1)
    inside = owner[:len(view)] == owner[WINDOW - 1:]
    cut = np.concatenate(([True], (at[1:] != at[:-1]) | (owner[1:len(view)] != owner[:len(view) - 1])))
    starts = np.flatnonzero(inside & (cut | np.concatenate(([True], ~inside[:-1]))))
    group = np.cumsum(np.isin(np.arange(len(view)), starts)) - 1
    last = np.zeros(len(starts), int)
    np.maximum.at(last, group[inside], np.flatnonzero(inside))
    return grams[at[starts]], starts, last


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in blocks(batch["text"].tolist()):
            owner, words, _, _ = word_hashes(texts)
            anchor, start, _ = segments(words, owner)
            cuts = np.searchsorted(owner[start], np.arange(len(texts) + 1)) if len(start) else [0] * (len(texts) + 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first:first + len(texts)],
                                "anchors": [anchor[a:b].view(np.int64) for a, b in zip(cuts, cuts[1:])]})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments with a repeated anchor, their words as 64-bit hashes."""
    for batch in batches:
        for first, texts in blocks(batch["text"].tolist()):
            owner, words, _, _ = word_hashes(texts)
            anchor, start, last = segments(words, owner)
            begins = np.searchsorted(owner, np.arange(len(texts)))
            repeated = batch["repeated"].iloc[first:first + len(texts)].tolist()
            wanted = np.zeros(len(start), bool)
            cuts = np.searchsorted(owner[start], np.arange(len(texts) + 1)) if len(start) else [0] * (len(texts) + 1)
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                wanted[a:b] = np.isin(anchor[a:b].view(np.int64), repeated[k])
            rows = np.flatnonzero(wanted)
            of = owner[start[rows]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy()[first + of], "start": start[rows] - begins[of],
                "anchor": anchor[rows].view(np.int64),
                "words": [words[a:b + WINDOW].tobytes() for a, b in zip(start[rows], last[rows])]})


def earliest_places(part: pd.DataFrame) -> pd.DataFrame:
    """For each segment, the earliest document and start of each of its windows."""
    sizes = part["words"].map(len).to_numpy() // 8
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int((sizes + 1).sum()), np.int64)
    filled = np.ones(len(text), bool)
    filled[begins + sizes] = False
    text[filled] = np.unique(np.frombuffer(b"".join(part["words"]), np.uint64), return_inverse=True)[1] + 1
    segment = np.repeat(np.arange(len(part)), sizes + 1)
    offset = np.arange(len(text)) - begins[segment]
    doc, start = part["doc_id"].to_numpy()[segment], part["start"].to_numpy()[segment] + offset
    place = np.empty(len(text), np.int64)
    by_place = np.lexsort((start, doc))
    place[by_place] = np.arange(len(text))
    index = WordIndex(text, WINDOW)
    counts = sizes - WINDOW + 1
    windows, low = index.match(begins + counts - 1, counts)
    # The intervals of different windows do not overlap; each holds all places of its window.
    edges = np.unique(index.starts)
    first = np.minimum.reduceat(place[index.order], edges)
    least = np.empty(len(text), np.int64)
    least[windows] = first[np.searchsorted(edges, low)]
    least = least[np.flatnonzero(offset <= sizes[segment] - WINDOW)]
    found = by_place[least]
    cuts = np.cumsum(counts)[:-1]
    return pd.DataFrame({"key": part["key"].to_numpy(), "docs": np.split(doc[found], cuts),
                         "starts": np.split(start[found], cuts)})


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index whole anchors at a time, about ``INDEX_WORDS`` words together."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) * 30 > INDEX_WORDS:
            rows = pd.concat(held)
            last = (rows["anchor"] == rows["anchor"].iloc[-1]) & (rows["part"] == rows["part"].iloc[-1])
            if not last.all():
                yield earliest_places(rows[~last])
                held = [rows[last]]
            else:
                held = [rows]
    if held and len(rows := pd.concat(held)):
        yield earliest_places(rows)


def _segments(texts: DataFrame) -> DataFrame:
    """Segments whose anchor occurs twice or more, with a key that equal ones share."""
    anchors = stored(texts.mapInPandas(_anchors, "doc_id long, anchors array<long>"), "anchors")
    single = anchors.select("doc_id", F.explode("anchors").alias("anchor"))
    repeats = stored(single.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    wanted = single.join(repeats, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("repeated"))
    return texts.join(wanted, "doc_id").mapInPandas(
        _cut, "doc_id long, start long, anchor long, words binary").withColumn(
        "key", F.struct(F.xxhash64("words").alias("a"), F.xxhash64(F.lit(1), "words").alias("b")))


def _earliest(cut: DataFrame) -> DataFrame:
    """For each different segment, the earliest document and start of each of its windows."""
    different = cut.groupBy("anchor", "key").agg(F.min(F.struct("doc_id", "start", "words")).alias("least")).select(
        "anchor", "key", "least.*")
    sizes = different.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_SEGMENTS).cast("int").alias("parts"))
    hot = stored(sizes.where("parts > 1"), "hot-anchors")
    sharded = different.join(hot, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.col("key.a"), F.col("parts")).cast("int"))
    found = stored(sharded.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInPandas(
        _index, "key struct<a:long,b:long>, docs array<long>, starts array<long>"), "earliest")
    if hot.take(1):
        found = _over_shards(found, sharded.where("parts > 1").select("key", "words"))
    return found


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``starts``, the windows of a document that start earlier elsewhere."""
    texts = docs.select("doc_id", "text")
    cut = settled(docs.sparkSession, lambda: _segments(texts), "segments")
    found = reduce(DataFrame.unionByName, [
        _earliest(cut.where(F.pmod("anchor", F.lit(PASSES)) == k)) for k in range(PASSES)])
    places = cut.select("doc_id", "start", "key").join(found, "key").select("doc_id", F.filter(F.transform(
        F.arrays_zip("docs", "starts"), lambda first, at: F.when(
            (first["docs"] < F.col("doc_id"))
            | (first["docs"] == F.col("doc_id")) & (first["starts"] < F.col("start") + at),
            F.col("start") + at)), lambda at: at.isNotNull()).alias("starts"))
    return places.where(F.size("starts") > 0).groupBy("doc_id").agg(
        F.flatten(F.collect_list("starts")).alias("starts"))


def _over_shards(found: DataFrame, split: DataFrame) -> DataFrame:
    """The least of what several shards of one anchor found for equal windows."""
    windows = found.join(split, "key").select("key", F.posexplode(F.arrays_zip("docs", "starts")).alias("at", "place"), "words")
    windows = windows.select("key", "at", "place", F.sha2(F.substring(
        F.col("words"), F.col("at") * 8 + 1, F.lit(WINDOW * 8)), 256).alias("window"))
    least = windows.groupBy("window").agg(F.min("place").alias("least"))
    merged = windows.join(least, "window").groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("at", "least"))).alias("all")).select(
        "key", F.col("all.least.docs").alias("docs"), F.col("all.least.starts").alias("starts"))
    return found.join(split, "key", "left_anti").unionByName(merged)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the text without removed words.

    Text between kept words is kept as it was, so a text without repeats is unchanged.
    """
    def rebuild(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in blocks(batch["text"].tolist()):
                owner, _, begin, end = word_hashes(texts)
                cuts, rows = np.searchsorted(owner, np.arange(len(texts) + 1)), []
                for k, text in enumerate(texts):
                    n, starts = int(cuts[k + 1] - cuts[k]), batch["starts"].iloc[first + k]
                    gone = np.zeros(n + 1, int)
                    if starts is not None and len(starts):
                        np.add.at(gone, starts, 1)
                        np.add.at(gone, np.asarray(starts) + WINDOW, -1)
                        gone = np.cumsum(gone)
                        edges = np.flatnonzero(np.diff(np.concatenate(([1], gone[:n] > 0, [1])).astype(int)))
                        a, b = begin[cuts[k]:cuts[k + 1]], end[cuts[k]:cuts[k + 1]]
                        text = b" ".join(text[a[i]:b[j - 1]] for i, j in zip(edges[::2], edges[1::2]))
                    rows.append((batch["doc_id"].iloc[first + k], n, int((gone[:n] > 0).sum()),
                                 text.decode("utf-8", "surrogatepass")))
                yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    windows = settled(docs.sparkSession, lambda: repeated_windows(docs), "repeated-windows")
    return docs.select("doc_id", "text").join(windows, "doc_id", "left").mapInPandas(
        rebuild, "doc_id long, n_words long, n_removed long, kept string")
