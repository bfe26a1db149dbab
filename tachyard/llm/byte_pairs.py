"""Byte-level BPE encoding and decoding of whole tables.

A text is split into words by the vocabulary's pattern.  Every distinct word that a task
meets is encoded once: it starts as single bytes, and a fold joins the adjacent pair of
lowest rank, leftmost first, until no pair has a rank.  Decoding concatenates the bytes
of each id.  Ids are kept packed, as consecutive little-endian 32-bit integers.

The work is a map over rows without a shuffle.  A task keeps at most ``KEPT_WORDS``
encoded words and starts afresh beyond that, so memory is bounded.

Defined cases: a null or empty text has no ids and decodes to nothing; repeated rows are
encoded alike; a single word of any length takes time in proportion to its length, times
a logarithm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from struct import pack, unpack

import pandas as pd
from pyspark.sql import DataFrame

from tachyard.llm.packing import SPLIT

KEPT_WORDS = 500_000
LONG_WORD = 64
NO_RANK = 1 << 32  # above every rank


def fold_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _fold_long(word, ranks)
    cuts, rank = list(range(len(word) + 1)), ranks.get
    pairs = [rank(word[i:i + 2], NO_RANK) for i in range(len(word) - 1)]
    while pairs and (least := min(pairs)) < NO_RANK:
        i = pairs.index(least)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(word[cuts[i]:cuts[i + 2]], NO_RANK)
        if i:
            pairs[i - 1] = rank(word[cuts[i - 1]:cuts[i + 1]], NO_RANK)
    return [ranks[word[a:b]] for a, b in pairwise(cuts)]


def _fold_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same fold with a heap, for words whose pairs are too many to search each time."""
    ends = list(range(1, len(word) + 1))  # where the part that starts at a byte ends
    before = list(range(-1, len(word) - 1))
    pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        # A pair is stale once one of its parts has grown or been joined.
        if middle <= start or middle >= len(word) or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, -1
        if end < len(word):
            before[end] = start
            if (joined := ranks.get(word[start:ends[end]])) is not None:
                heappush(pairs, (joined, start, ends[end]))
        left = before[start]
        if left >= 0 and (joined := ranks.get(word[left:end])) is not None:
            heappush(pairs, (joined, left, end))
    return [ranks[word[i:end]] for i, end in enumerate(ends) if end > 0]


def word_encoder(ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    """A function from texts to packed ids that encodes each distinct word once."""
    import regex
    words, known = regex.compile(SPLIT), {}

    def encode_text(text: str) -> bytes:
        found = words.findall(text)
        for word in set(found).difference(known):
            ids = fold_merges(word.encode("utf-8"), ranks)
            known[word] = pack(f"<{len(ids)}I", *ids)
        packed = b"".join(map(known.__getitem__, found))
        if len(known) > KEPT_WORDS:
            known.clear()
        return packed
    return encode_text


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and the packed token ``ids`` of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text = word_encoder(shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [encode_text(t or "") for t in batch["text"]]})
    return docs.select("doc_id", "text").mapInPandas(encoded, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token = shared.value.__getitem__
        for batch in batches:
            yield batch.assign(decoded=[b"".join(map(token, unpack(f"<{len(ids) // 4}I", ids)))
                                        for ids in batch["ids"]])
    return encoded.select("doc_id", "ids").mapInPandas(decoded, "doc_id long, ids binary, decoded binary")
