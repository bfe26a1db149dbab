"""Packing of token sequences as a cutting-stock problem.

Documents are tokenised and cut into full pieces of ``CAPACITY`` tokens, and what remains
at the last multiples of ``CUTS``.  Few distinct lengths are left, none of them hard to
combine, so the program below is small and sequences fill up.

Only the histogram of piece lengths decides how pieces share sequences.  A linear
program over patterns (how many pieces of each length a sequence holds) is solved by
column generation: the duals of the current patterns price every length, a knapsack
over lengths finds the best new pattern, and it enters while it improves the program.
Patterns are rounded down to whole sequences, and what is left over is placed greedily.

Pieces are ranked within their length, and a pattern owns ranges of ranks.  Each piece
thus finds its sequence and offset by itself, in any task.

Defined cases: a null or empty text is its end token alone; repeated rows are packed
one by one; an empty table has no sequences.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tachyard.llm.tables import stored

CAPACITY = 1024
CUTS = (1024, 512, 64)
END_TOKEN = 0
SPECIAL = {"<|endoftext|>": 50256}  # texts that are one token, which the rank file lacks
GAP = 0.004          # column generation stops within this share of the optimum
MAX_PATTERNS = 4000
# How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def token_encoder(ranks: dict[bytes, int]) -> Callable[[str], np.ndarray]:
    """A function from texts to their token ids."""
    import tiktoken
    from tachyard.llm.byte_pairs import word_encoder
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    by_word = word_encoder(ranks)
    special, number = next(iter(SPECIAL.items()))

    def encode(text: str) -> np.ndarray:
        try:
            return np.array(encoding.encode(text, allowed_special="all"), "<u4")
        except ValueError:  # its splitter gives up on a million spaces in a row
            parts = np.array(number, "<u4").tobytes().join(map(by_word, text.split(special)))
            return np.frombuffer(parts, "<u4")
    return encode


def pieces(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per piece: where it lies in its document, its length and its checksum."""
    broadcast = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_encoder(broadcast.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), np.array(END_TOKEN, "<u4"))
                at = {*range(0, len(ids), CAPACITY), len(ids), *(len(ids) // n * n for n in CUTS)}
                for start, end in pairwise(sorted(at)):
                    part = ids[start:end]
                    rows.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids)))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable content of a sequence, as a count per length (unbounded knapsack)."""
    value, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        n = fits[room]
        value[room] = value[room - 1]
        if n:
            worth = prices[:n] + value[room - lengths[:n]]
            at = int(worth.argmax())
            if worth[at] > value[room] + 1e-12:
                value[room], chosen[room] = worth[at], at
    pattern, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= lengths[chosen[room]]
    return pattern


def solve(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (a column each) and how often to use them, near the LP optimum."""
    base = np.diag((capacity // lengths).astype(float))
    inverse, amount = np.diag(1 / base.diagonal()), demand / base.diagonal()
    for _ in range(MAX_PATTERNS):
        prices = inverse.sum(0)
        pattern = best_pattern(prices, lengths, capacity)
        worth = prices @ pattern
        if worth <= 1 + GAP:
            break
        column = inverse @ pattern
        ratio = np.divide(amount, column, out=np.full(len(amount), np.inf), where=column > 1e-9)
        leaves = int(ratio.argmin())
        amount -= ratio[leaves] * column
        amount[leaves] = ratio[leaves]
        base[:, leaves] = pattern
        row = inverse[leaves] / column[leaves]
        inverse -= np.outer(column, row)
        inverse[leaves] = row
    return base, np.maximum(amount, 0)


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Slots for all pieces: ``length``, first ``rank``, ``per`` sequence, first
    ``sequence`` and ``offset`` of the slots that a pattern gives to a length."""
    lengths = np.array(sorted(histogram), int)
    left = np.array([histogram[n] for n in lengths], int)
    patterns: list[tuple[dict[int, int], int]] = []
    if len(lengths):
        columns, amount = solve(lengths, left.astype(float), capacity)
        for k in np.argsort(-amount):
            pattern = columns[:, k].astype(int)
            used = pattern > 0
            times = min(int(amount[k] + 1e-6), int((left[used] // pattern[used]).min()))
            if times > 0:
                left -= times * pattern
                patterns.append((dict(zip(np.flatnonzero(used), pattern[used])), times))
    # The rest is bounded by the patterns' sizes: longest first, each filled greedily.
    while left.any():
        pattern, room = Counter(), capacity
        for at in reversed(np.flatnonzero(left)):
            take = min(int(left[at]), room // int(lengths[at]))
            if take:
                pattern[at], room = take, room - take * int(lengths[at])
        times = min(int(left[at]) // n for at, n in pattern.items())
        for at, n in pattern.items():
            left[at] -= times * n
        patterns.append((pattern, times))
    ranks, sequence, slots = np.zeros(len(lengths), int), 0, []
    for pattern, times in patterns:
        offset = 0
        for at, n in pattern.items():
            slots.append((lengths[at], ranks[at], n, sequence, offset))
            ranks[at] += n * times
            offset += n * lengths[at]
        sequence += times
    return pd.DataFrame(slots, columns=["length", "rank", "per", "sequence", "offset"]).sort_values(
        ["length", "rank"])


def pack(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its offset there."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    cut = stored(pieces(docs, ranks), "pack-pieces")
    # Lengths are numbered in buckets, so that a frequent length is not one task.
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = cut.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    counts = stored(cut.groupBy("length", "bucket").count(), "pack-counts")
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "start")
    ranked = cut.withColumn("place", F.row_number().over(order)).join(firsts, ["length", "bucket"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first") + F.col("place") - 1).alias("rank"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = plan(histogram)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wide = 1 << 44  # more than any rank
        keys = (slots["length"] * wide + slots["rank"]).to_numpy()
        for batch in batches:
            slot = slots.iloc[np.searchsorted(keys, batch["length"] * wide + batch["rank"], "right") - 1]
            within = batch["rank"].to_numpy() - slot["rank"].to_numpy()
            yield batch.drop(columns="rank").assign(
                sequence_id=slot["sequence"].to_numpy() + within // slot["per"].to_numpy(),
                offset=slot["offset"].to_numpy() + within % slot["per"].to_numpy() * batch["length"].to_numpy())

    return ranked.mapInPandas(place, "doc_id long, start long, length long, ids_crc32 long, "
                                     "doc_tokens long, sequence_id long, offset long")
