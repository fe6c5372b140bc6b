"""Exact top-k search against all scores on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from crashlens.llm import nearest
from crashlens.llm.nearest import exact_top_k

COLUMNS = "vec_id long, vector array<long>"


def all_scores(vectors, queries, k):
    out = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, v)), i) for i, v in vectors if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread, k", [(3, 5), (40, 20), (10 ** 4, 3), (10 ** 8, 7)])
def test_matches_all_scores(spark, monkeypatch, spread, k):
    monkeypatch.setattr(nearest, "PART_VECTORS", 100)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread, (6, 12))
    rows = [(int(i), [int(c) for c in centres[i % 6] + rng.integers(-spread, spread, 12) // 3])
            for i in rng.permutation(400)]
    rows += [(1000 + i, rows[i][1]) for i in range(30)]
    vectors = spark.createDataFrame(rows, COLUMNS).repartition(3)
    queries = [r for r in rows if r[0] % 7 == 0]
    got = exact_top_k(vectors, vectors.where("vec_id % 7 = 0"), k)
    assert sorted(map(tuple, got.collect())) == all_scores(rows, queries, k)


def test_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 4)
    monkeypatch.setattr(nearest, "PART_VECTORS", 10)
    rows = [(i, [i % 5, -i % 7, 1]) for i in range(40)]
    df = spark.createDataFrame(rows, COLUMNS)
    assert sorted(map(tuple, exact_top_k(df, df, 4).collect())) == all_scores(rows, rows, 4)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert exact_top_k(empty, empty).collect() == []
    rows = [(1, [1, 2], "x"), (2, [3], "x"), (3, [], "x"), (4, None, "x"), (5, [1, None], "x"),
            (None, [9, 9], "x"), (6, [0, -1, 5], "x"), (1, [1, 2], "x")]
    df = spark.createDataFrame(rows, COLUMNS + ", score string")
    assert exact_top_k(empty, df).collect() == []
    got = exact_top_k(df, df.where("vec_id = 1 OR vec_id = 3"), 2)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 3), (1, 2, 3, 0), (3, 1, 1, 0),
                                                 (3, 2, 1, 0)]
