"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE`` bytes, and only the document is
labelled.  Every passage is encoded, gated attention weighs the passages of a
document, and the weighted sum of their encodings is scored.  The weights of all
layers are learned together from document labels.

Fitting reads every passage of a bounded sample: at most ``PER_CLASS`` labelled documents
of either class, none of them longer than ``samples.MAX_CHARS``.  Scoring reads every
passage of every document, a few megabytes of text at a time.

Defined cases: a null or empty text is one passage without bytes and gets a score;
equal texts get equal scores; if the sample lacks a class, every score is the share
of the class it has (0.5 without any labels).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.llm.byte_words import blocks
from tachyard.llm.samples import labelled_sample, remainder

PASSAGE = 1024
PER_CLASS = 4000
HASHES = 256
SHRINK = 64  # bytes added to a passage's size, so that short texts have weak features
HIDDEN, GATE = 24, 12
STEPS, BATCH_DOCS, RATE = 800, 128, 0.01
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.7


def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Owner and features of each passage: hashed byte trigrams and shares of byte kinds."""
    sizes = np.array([max(1, -(-len(t) // PASSAGE)) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    passage = np.repeat(first, lengths) + place // PASSAGE
    wide = data.astype(np.uint32)
    grams = wide * np.uint32(0x9E3779B1)
    grams[1:] += wide[:-1] * np.uint32(0x85EBCA6B)
    grams[2:] += wide[:-2] * np.uint32(0xC2B2AE35)
    counts = np.bincount(passage * HASHES + (grams * np.uint32(0x27D4EB2F) >> np.uint32(24)),
                         minlength=len(owner) * HASHES).reshape(-1, HASHES)
    total = np.maximum(counts.sum(1), 1)
    kinds = [(data >= 65) & (data <= 90), (data >= 97) & (data <= 122) | (data >= 128),
             (data >= 48) & (data <= 57), data == 32]
    shares = [np.bincount(passage[k], minlength=len(owner)) / total for k in kinds]
    spread = (np.count_nonzero(counts, 1) / np.minimum(total, HASHES), np.log1p(total) / 7)
    return owner, np.column_stack([np.sqrt(counts / (total[:, None] + SHRINK)) * 4, *shares, *spread]).astype(np.float32)


def forward(net: dict, x: np.ndarray, starts: np.ndarray) -> dict:
    """All layers for passages ``x``, whose documents begin at ``starts``."""
    counts = np.diff(np.append(starts, len(x)))
    h = np.tanh(x @ net["w"] + net["b"])
    t, s = np.tanh(h @ net["v"]), 1 / (1 + np.exp(-(h @ net["u"])))
    logit = (t * s) @ net["a"]
    top = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), counts))
    weight = top / np.repeat(np.add.reduceat(top, starts), counts)
    z = np.add.reduceat(weight[:, None] * h, starts)
    p = 1 / (1 + np.exp(-np.clip(z @ net["c"] + net["d"], -30, 30)))
    return {"h": h, "t": t, "s": s, "weight": weight, "z": z, "p": p, "counts": counts}


def gradients(net: dict, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict:
    o = forward(net, x, starts)
    error = (o["p"] - y) / len(y)
    dz = np.repeat(error, o["counts"])[:, None] * net["c"]
    along = (dz * o["h"]).sum(1)
    mean = np.add.reduceat(o["weight"] * along, starts)
    dlogit = o["weight"] * (along - np.repeat(mean, o["counts"]))
    gate = dlogit[:, None] * net["a"]
    dt, ds = gate * o["s"] * (1 - o["t"] ** 2), gate * o["t"] * o["s"] * (1 - o["s"])
    dh = (o["weight"][:, None] * dz + dt @ net["v"].T + ds @ net["u"].T) * (1 - o["h"] ** 2)
    return {"w": x.T @ dh, "b": dh.sum(0), "v": o["h"].T @ dt, "u": o["h"].T @ ds,
            "a": (o["t"] * o["s"]).T @ dlogit, "c": o["z"].T @ error, "d": error.sum()}


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> dict:
    """Learn all layers by Adam on small batches of documents.

    The result is the mean over the last half of the steps, which evens out single batches.
    """
    rng = np.random.default_rng(seed)
    width = bags[0].shape[1]
    shapes = {"w": (width, HIDDEN), "b": (HIDDEN,), "v": (HIDDEN, GATE), "u": (HIDDEN, GATE),
              "a": (GATE,), "c": (HIDDEN,), "d": ()}
    net = {k: rng.normal(0, 0.1, s) if k not in "bd" else np.zeros(s) for k, s in shapes.items()}
    m, v, mean = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(3))
    for step in range(1, STEPS + 1):
        pick = rng.integers(0, len(bags), BATCH_DOCS)
        x = np.concatenate([bags[i] for i in pick])
        starts = np.concatenate(([0], np.cumsum([len(bags[i]) for i in pick])[:-1]))
        for k, g in gradients(net, x, starts, labels[pick]).items():
            g = g + 1e-4 * net[k]
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.99 * v[k] + 0.01 * g * g
            net[k] = net[k] - RATE * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)
            if step > STEPS // 2:
                mean[k] = mean[k] + net[k] / (STEPS - STEPS // 2)
    return mean


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality") -> dict | float:
    """The fitted layers, or a constant score if the sample lacks a class."""
    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in blocks(batch["text"].tolist()):
                owner, x = encode(texts)
                cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
                part = batch.iloc[first:first + len(texts)]
                yield pd.DataFrame({"id": part["id"], "label": part["label"], "bag": [
                    x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})
    sample = labelled_sample(docs, labels, label, PER_CLASS, FOLDS, HELD_OUT)
    found = sample.mapInPandas(bags, "id long, label int, bag binary").toPandas().sort_values(["id", "bag"])
    y = found["label"].to_numpy(float)
    if len(set(y)) < 2:
        return float(y.mean()) if len(y) else 0.5
    width = encode([b""])[1].shape[1]
    x = [np.frombuffer(b, np.float32).reshape(-1, width) for b in found["bag"]]
    return fit(x, y)


def document_scores(net: dict | float, texts: list[bytes]) -> np.ndarray:
    """The score of each text."""
    if isinstance(net, float):
        return np.full(len(texts), net)
    owner, x = encode(texts)
    return forward(net, x, np.flatnonzero(np.diff(owner, prepend=-1)))["p"]


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is predicted to be good, whatever their ids."""
    net = learn(docs, labels)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([p for _, part in blocks(texts.tolist()) for p in document_scores(net, part)], dtype=float)

    return docs.where(F.pandas_udf(score, "double")("text") >= THRESHOLD)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document."""
    net = learn(docs, labels)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in blocks(batch["text"].tolist()):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first:first + len(texts)],
                                    "score": document_scores(net, texts)})

    scored = docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
