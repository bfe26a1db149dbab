"""Mined negatives equal those of a walk over all rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tachyard.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 33, 70), (65, 64, 130), (100, 5, 3), (0, 64, 40)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-2**40, 2**40, size) for size in (shape[:2], shape[1:]))
    assert (H.product(a, b) == a @ b).all()


def _by_hand(rows, every):
    rows = [(i, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v], label) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, kind) for i, v, kind in rows)
        for positive, i in [(-s, i) for s, i, kind in scored if kind == label and i != anchor][:5]:
            near = [(-s, k) for s, k, kind in scored if kind != label and 50 * positive <= -100 * s <= 95 * positive]
            found += [(anchor, i, rank, k, positive, s) for rank, (s, k) in enumerate(near[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [7, 1000])
def test_negatives_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(H, "TILE_ANCHORS", tile)
    monkeypatch.setattr(H, "TILE_CANDIDATES", 3 * tile)
    rng = random.Random(tile)
    # few distinct values, so that many scores are equal
    rows = [(k, [rng.choice([-0.3, 0.1, 0.5, 1.0]) for _ in range(6)], rng.randrange(3), "x") for k in range(150)]
    rows += [(200, None, 1, "x"), (205, [0.1, None], 1, "x"), (210, [float("nan")] * 6, 1, "x"), (None, [1.0], 1, "x"),
             (215, [float("inf")] * 6, 1, "x"), (220, [1.0] * 6, None, "x"), (225, [1.0, 1.0], 2, "x"), (230, [], 2, "x")]
    mined = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, mined.collect())) == _by_hand(rows, 5)


def test_no_rows_and_no_positives(spark):
    rows = spark.createDataFrame([(5, [1.0], 1, "x"), (6, [1.0], 2, "x")], SCHEMA)
    assert H.hard_negatives(rows, F.col("vec_id") % 5 == 0).count() == 0
    assert H.hard_negatives(rows.limit(0), F.col("vec_id") % 5 == 0).count() == 0
