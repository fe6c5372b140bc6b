"""Exact medians per group, including tiny groups, ties, a NULL group and NULL values."""

from __future__ import annotations

import random
import statistics

from crashlens.operators.quantiles import exact_median_by


def test_exact_median_matches_statistics(spark):
    rng = random.Random(1)
    sizes = {"a": 1, "b": 2, None: 4000, "c": 7, "e": 10}
    rows = []
    for g, n in sizes.items():
        for _ in range(n):
            v = float(rng.choice([1, 2, 2, 3, 5, 8, 13])) if g in ("c", "e") else rng.random() * 100
            rows.append((g, v))
    rows += [("d", None), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r[0]: (r[1], r[2]) for r in exact_median_by(df, ["g"], "v", "m", count_name="n").collect()}
    assert set(got) == set(sizes)
    for g in sizes:
        values = [v for k, v in rows if k == g and v is not None]
        assert got[g][0] == len(values)
        assert abs(got[g][1] - statistics.median(values)) < 1e-9


def test_exact_median_with_coarse_sketch_falls_back_correctly(spark):
    rows = [("x", float(v)) for v in range(1, 1002)] + [("y", 5.0)] * 50 + [("y", 7.0)] * 51
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r[0]: r[1] for r in exact_median_by(df, ["g"], "v", "m", accuracy=10).collect()}
    assert got == {"x": 501.0, "y": 7.0}
