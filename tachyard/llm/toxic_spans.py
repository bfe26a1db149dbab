"""Toxic spans tagged by a linear-chain conditional random field.

Only documents are labelled, so words get their labels first: in the sample, a word
is toxic where it stands in a toxic document and is far more frequent in toxic
documents than in others, in several contexts.  The field has two states and learns a weight per
known word and the weights of state changes from these labelled words.

Chains are at most ``CHAIN`` consecutive words, so texts of any length are tagged
whole and in parallel.  Forward-backward marginals give each word's probability of
being toxic.  The score of a document is the highest of them, and runs of words
above one half are its offending spans.

Words are runs of letters, lower-cased in ASCII.  Fitting reads the whole texts of a
bounded sample: at most ``PER_CLASS`` labelled documents of either class, none of them
longer than ``samples.MAX_CHARS``.

Defined cases: null and empty texts have no words and score 0; equal texts score
alike; without toxic documents in the sample no word is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.llm.byte_words import blocks, mix, word_hashes
from tachyard.llm.samples import labelled_sample, remainder

LETTERS = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
CHAIN = 64
PER_CLASS = 1500
MIN_SHARE, MIN_CONTEXTS = 0.9, 3  # toxic share of a word's contexts; toxic contexts it needs
STEPS, RATE, DECAY = 40, 0.5, 1e-5
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.5


def chains(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each word when a text's words are cut into chains."""
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    place = np.arange(len(owner)) - np.repeat(firsts, np.diff(np.append(firsts, len(owner))))
    column = place % CHAIN
    return np.cumsum(column == 0) - 1, column


def marginals(scores: np.ndarray, used: np.ndarray, moves: np.ndarray,
              expect: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward over all chains at once; position first, chain second.

    ``scores`` are the words' weights for the toxic state and ``moves`` those of state
    changes.  Messages are kept as the share of the toxic state.  Returns each word's
    toxic probability and, if asked for, the expected state changes.
    """
    length = len(scores)
    toxic = np.where(used, np.exp(np.clip(scores, -30, 30)), 1)
    (s00, s01), (s10, s11) = np.exp(moves)
    ahead, back = np.empty_like(toxic), np.full_like(toxic, 0.5)
    ahead[0] = toxic[0] / (1 + toxic[0])
    for t in range(1, length):
        a = ahead[t - 1]
        on = ((1 - a) * s01 + a * s11) * toxic[t]
        ahead[t] = on / (on + (1 - a) * s00 + a * s10)
    for t in range(length - 2, -1, -1):
        off, on = 1 - back[t + 1], back[t + 1] * toxic[t + 1]
        one, zero = off * s10 + on * s11, off * s00 + on * s01
        # Places past a chain's end must not pull on the words inside it.
        back[t] = np.where(used[t + 1], one / (one + zero), 0.5)
    both = ahead * back
    p = both / (both + (1 - ahead) * (1 - back))
    if not expect:
        return p, None
    a, off, on = ahead[:-1], 1 - back[1:], back[1:] * toxic[1:]
    pairs = np.stack([(1 - a) * s00 * off, (1 - a) * s01 * on, a * s10 * off, a * s11 * on])
    pairs *= used[1:] / pairs.sum(0)
    return p, pairs.sum((1, 2)).reshape(2, 2)


def fit(owner: np.ndarray, words: np.ndarray, toxic_doc: np.ndarray) -> dict:
    """Word and state-change weights from the documents' labels."""
    # Counted once per preceding word, so that copies of a text count once.
    before = np.concatenate(([0], words[:-1])).astype(np.uint64)
    toxic = toxic_doc[owner]
    _, once = np.unique(mix(words ^ mix(before)) ^ toxic.astype(np.uint64), return_index=True)
    vocabulary, first = np.unique(words[once], return_inverse=True)
    toxic = toxic[once]
    in_toxic = np.bincount(first, toxic, len(vocabulary))
    in_other = np.bincount(first, ~toxic, len(vocabulary))
    total = in_toxic + in_other
    known = total >= 2
    share, usual = in_toxic / total, toxic.mean()
    # Log-likelihood ratio against the word standing in toxic documents by chance.
    surprise = in_toxic * np.log(np.maximum(share, 1e-9) / usual) + in_other * np.log(
        np.maximum(1 - share, 1e-9) / (1 - usual))
    marked = vocabulary[(share >= MIN_SHARE) & (surprise > np.log(len(vocabulary)))
                        & (in_toxic >= MIN_CONTEXTS)]
    vocabulary = vocabulary[known]
    y = np.isin(words, marked) & toxic_doc[owner]
    at = lookup(vocabulary, words)
    row, column = chains(owner)
    used = np.zeros((CHAIN, row[-1] + 1), bool)
    used[column, row] = True
    truth = np.zeros(used.shape, int)
    truth[column, row] = y
    inner = used[1:]
    counts = np.zeros((2, 2))
    np.add.at(counts, (truth[:-1][inner], truth[1:][inner]), 1)
    times = np.bincount(at, minlength=len(vocabulary) + 1)
    right = np.bincount(at, y, len(vocabulary) + 1)
    weights, moves = np.full(len(vocabulary) + 1, -2.0), np.zeros((2, 2))
    for _ in range(STEPS):
        scores = np.zeros(used.shape)
        scores[column, row] = weights[at]
        p, pairs = marginals(scores, used, moves, expect=True)
        expected = np.bincount(at, p[column, row], len(vocabulary) + 1)
        # Per-word steps in proportion to how often the word occurs.
        weights += RATE * 8 * (right - expected) / np.maximum(times, 1) - DECAY * weights
        moves += RATE * (counts - pairs) / max(1, inner.sum())
    return {"vocabulary": vocabulary, "weights": weights, "moves": moves}


def lookup(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places of words in the sorted vocabulary; unknown words share the last place."""
    at = np.searchsorted(vocabulary, words)
    at[at == len(vocabulary)] = 0
    return np.where(vocabulary[at] == words, at, len(vocabulary)) if len(vocabulary) else at


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> dict | None:
    """The fitted field, or None if the sample has no toxic or no other words."""
    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in blocks(batch["text"].tolist()):
                owner, hashes, _, _ = word_hashes(texts, ~LETTERS, lower=True)
                cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
                part = batch.iloc[first:first + len(texts)]
                yield pd.DataFrame({"id": part["id"], "label": part["label"], "words": [
                    hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})
    found = (labelled_sample(docs, labels, label, PER_CLASS, FOLDS, HELD_OUT)
             .mapInPandas(words, "id long, label int, words binary").toPandas().sort_values(["id", "words"]))
    bags = [np.frombuffer(w, np.uint64) for w in found["words"]]
    toxic = found["label"].to_numpy() == 1
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    if len(set(toxic[owner])) < 2:
        return None
    return fit(owner, np.concatenate(bags), toxic)


def characters_before(text: bytes) -> np.ndarray:
    """The number of characters that begin before each byte of UTF-8 text, and in all of it."""
    begins = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    return np.concatenate(([0], np.cumsum(begins)))


def tag(field: dict, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Score and offending character spans of each text."""
    score, spans = np.zeros(len(texts)), [[] for _ in texts]
    owner, words, starts, ends = word_hashes(texts, ~LETTERS, lower=True)
    if not len(owner):
        return score, spans
    row, column = chains(owner)
    scores, used = np.zeros((CHAIN, row[-1] + 1)), np.zeros((CHAIN, row[-1] + 1), bool)
    scores[column, row], used[column, row] = field["weights"][lookup(field["vocabulary"], words)], True
    p = marginals(scores, used, field["moves"])[0][column, row]
    np.maximum.at(score, owner, p)
    hits = np.flatnonzero(p >= 0.5)
    joined = np.diff(hits, prepend=-2) == 1
    joined[1:] &= owner[hits[1:]] == owner[hits[:-1]]
    document = -1
    for at, follows in zip(hits, joined):
        if owner[at] != document:
            document = owner[at]
            found, before = spans[document], characters_before(texts[document])
        if follows:
            found[-1] = (found[-1][0], int(before[ends[at]]))
        else:
            found.append((int(before[starts[at]]), int(before[ends[at]])))
    return score, spans


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``spans`` for every document.

    Spans hold the first character and the one after the last, counted from 0.
    """
    field = learn(docs, labels)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in blocks(batch["text"].tolist()):
                p, spans = tag(field, texts) if field else (np.zeros(len(texts)), [[] for _ in texts])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first:first + len(texts)], "score": p,
                                    "spans": [[{"start": a, "end": b} for a, b in s] for s in spans]})

    rows = docs.select("doc_id", "text").mapInPandas(
        scored, "doc_id long, score double, spans array<struct<start:int,end:int>>")
    return rows.select("doc_id", (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
                       (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
