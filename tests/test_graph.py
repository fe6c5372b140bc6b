"""Graph jobs against brute force on small graphs."""

from __future__ import annotations

import numpy as np

from crashlens.operators.graph import connected_components, shared_group_pagerank
from crashlens.plans.networks import vin_crash_components, zip_coinvolvement_rank


def test_components_follow_chains(spark):
    # Made-up VINs linking crashes 1-2-3 in a chain, 7-8 in a pair, 9 alone.
    units = spark.createDataFrame(
        [(1, "A"), (2, "A"), (2, "B"), (3, "B"), (3, "B"), (7, "C"), (8, "C"), (9, "D"),
         (None, "A"), (5, None)], "CRASH_ID bigint, VIN string")
    got = {tuple(r) for r in vin_crash_components(units).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (7, 7, 2), (8, 7, 2)}


def test_components_long_chain(spark):
    n = 5000
    edges = [(i, f"v{i}") for i in range(n)] + [(i + 1, f"v{i}") for i in range(n)]
    df = spark.createDataFrame(edges, "m bigint, g string")
    labels = {r[0]: r[1] for r in connected_components(df, "m", "g").collect()}
    assert set(labels.values()) == {0} and len(labels) == n + 1


def brute_pagerank(memberships, nodes, d=0.85):
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    groups = {}
    for m, g in set(memberships):
        groups.setdefault(g, set()).add(m)
    for members in groups.values():
        for a in members:
            for b in members:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        x = np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - d) / n + d * (w.T @ x) + d * r[out == 0].sum() / n
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_power_iteration(spark):
    # Made-up postal codes; crash 4 has one code only and code Z has no crash.
    rows = [("A", 1), ("B", 1), ("C", 1), ("A", 2), ("B", 2), ("C", 3), ("D", 3), ("D", 4),
            ("A", 1), ("Z", None)]
    df = spark.createDataFrame(rows, "DRVR_ZIP string, CRASH_ID bigint")
    got = {r[0]: r[1] for r in zip_coinvolvement_rank(df).collect()}
    want = brute_pagerank([(m, g) for m, g in rows if g is not None], sorted({m for m, _ in rows}))
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def test_pagerank_on_sample_tables(spark, sf0001):
    persons = spark.read.parquet(f"{sf0001}/persons.parquet")
    got = {r[0]: r[1] for r in zip_coinvolvement_rank(persons).collect()}
    rows = [(r[0], r[1]) for r in persons.where("DRVR_ZIP IS NOT NULL").select(
        "DRVR_ZIP", "CRASH_ID").collect()]
    want = brute_pagerank([(m, g) for m, g in rows if g is not None], sorted({m for m, _ in rows}))
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8


def test_pagerank_empty(spark):
    df = spark.createDataFrame([], "m string, g bigint")
    assert shared_group_pagerank(df, df, "m", "g").collect() == []
