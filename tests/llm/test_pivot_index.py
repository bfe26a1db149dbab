"""Links found through the pivot lists, compared with all pairs."""

import numpy as np
import pytest

from tachyard.llm import pivot_index as P


def _rows(spark, vectors, extra=()):
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *extra], "vec_id long, embedding array<float>")


def _crowds(rng, base: int, cosine: float) -> np.ndarray:
    """Vectors in 64 dimensions, some with copies at about the given cosine."""
    points = rng.standard_normal((base, 64))
    points /= np.linalg.norm(points, axis=1)[:, None]
    noise = np.sqrt(1 / cosine**2 - 1)
    copies = []
    for k in range(0, base, 4):
        away = rng.standard_normal((1 + k % 5, 64))
        away -= (away @ points[k])[:, None] * points[k]
        copies.append(points[k] + noise * away / np.linalg.norm(away, axis=1)[:, None])
    return np.concatenate([points, *copies]).astype(np.float32)


def _by_hand(vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    return linked


@pytest.mark.parametrize("block", [2000, 10])
def test_links_reach_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(P, "BLOCK", block)
    vectors = _crowds(np.random.default_rng(block), 800, 0.951)
    linked = _by_hand(vectors)
    found = {r.vec_id: r for r in P.near_vectors(_rows(spark, vectors)).collect()}
    assert len(found) == len(vectors)
    degrees = np.array([found[k].n_links for k in range(len(vectors))])
    assert (degrees <= linked.sum(1)).all()
    assert degrees.sum() >= 0.95 * linked.sum() > 0
    for r in found.values():
        assert r.component_id <= r.vec_id and r.kept == (r.component_id == r.vec_id)
        assert (r.component_id == r.vec_id) or r.n_links > 0


def test_one_crowd_of_near_and_equal_vectors_is_one_class(spark, monkeypatch):
    monkeypatch.setattr(P, "BLOCK", 50)
    rng = np.random.default_rng(4)
    middle = rng.standard_normal(64)
    crowd = middle + 0.1 * rng.standard_normal((300, 64))
    vectors = np.concatenate([rng.standard_normal((200, 64)), crowd, crowd[:40], crowd[:1].repeat(60, 0)])
    rows = P.near_vectors(_rows(spark, vectors.astype(np.float32))).collect()
    assert {(r.n_links, r.component_id) for r in rows if r.vec_id >= 200} == {(399, 200)}
    assert all(r.kept and r.n_links == 0 for r in rows if r.vec_id < 200)


def test_odd_vectors_link_with_nothing(spark):
    odd = [(10, None), (11, []), (12, [0.0, 0.0]), (13, [1.0, None]), (14, [float("nan"), 1.0]),
           (15, [float("inf"), 1.0]), (None, [1.0, 0.0]), (16, [3.0]), (17, [1e-40, 0.0])]
    rows = P.near_vectors(_rows(spark, [[1, 0], [0, 1], [2, 0.1], [-1, 0]], odd)).collect()
    linked = {r.vec_id: (r.n_links, r.component_id) for r in rows if r.n_links}
    assert linked == {0: (3, 0), 2: (3, 0), 16: (3, 0), 17: (3, 0)}
    assert len(rows) == 13
    assert P.near_vectors(_rows(spark, [[1.0]]).limit(0)).count() == 0
    assert [tuple(r) for r in P.near_vectors(_rows(spark, [[1.0]])).collect()] == [(0, 0, 0, True)]
