"""Similar vectors against all pairs, with large groups split into blocks."""

from __future__ import annotations

import numpy as np
import pytest

from crashlens.llm import embeddings
from crashlens.llm.embeddings import similar_vectors


def brute_force(vectors, threshold):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    group = np.arange(len(vectors))
    while True:
        new = np.minimum(group, np.where(near, group, len(group)).min(axis=1))
        if (new == group).all():
            return near.sum(axis=1), group
        group = new


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 32))
    vectors[:90] = vectors[0] + 0.05 * rng.normal(size=(90, 32))
    vectors[100:160:2] = vectors[101:160:2] * 2 + 0.1 * rng.normal(size=(30, 32))
    vectors[200:220] = vectors[200]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id int, embedding array<double>")
    got = sorted(similar_vectors(frame.repartition(3)).collect())
    links, groups = brute_force(vectors, 0.9)
    assert sum(r.n_links for r in got) >= 0.97 * links.sum()
    assert np.mean([r.component_id == g for r, g in zip(got, groups)]) > 0.98
    assert all(r.n_links <= n and r.kept == (r.vec_id == r.component_id)
               for r, n in zip(got, links))


def test_recall_at_the_threshold(spark):
    rng = np.random.default_rng(8)
    first = rng.normal(size=(400, 48))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    across = rng.normal(size=first.shape)
    across -= (across * first).sum(axis=1, keepdims=True) * first
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    vectors = np.concatenate([first, 0.905 * first + (1 - 0.905 ** 2) ** 0.5 * across])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id int, embedding array<double>")
    assert sum(r.n_links for r in similar_vectors(frame).collect()) >= 0.9 * 800


@pytest.mark.parametrize("shared", [0, 0.84])
def test_recall_with_a_shared_direction(spark, shared):
    rng = np.random.default_rng(9)
    first, across = (x / np.linalg.norm(x, axis=1, keepdims=True)
                     for x in rng.normal(size=(2, 4000, 63)))
    across -= (across * first).sum(axis=1, keepdims=True) * first
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    own = 1 - shared ** 2
    cosine = (0.905 - shared ** 2) / own
    vectors = own ** 0.5 * np.concatenate([first, cosine * first + (1 - cosine ** 2) ** 0.5 * across])
    vectors = np.column_stack([np.full(8000, float(shared)), vectors])
    assert np.allclose((vectors[:4000] * vectors[4000:]).sum(axis=1), 0.905)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id int, embedding array<double>")
    assert sum(r.n_links > 0 for r in similar_vectors(frame).collect()) >= 0.95 * 8000


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [1.0, 1.0]), (8, [1.0, 1.0]), (9, [1e300, 1e300]),
            (10, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(frame).collect()}
    assert got.pop(None) == (0, None)
    assert got == {i: (0, i) for i in (1, 2, 3, 4, 5, 6, 10)} | {i: (2, 7) for i in (7, 8, 9)}
    assert similar_vectors(frame.limit(0)).collect() == []
