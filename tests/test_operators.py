"""Generic operators on small made-up rows: three-valued logic, NULL keys, ties, fan-out.

All rows below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.operators import aggregates as agg
from crashlens.operators import filters as flt
from crashlens.operators import joins as jn
from crashlens.operators import ranking as rk
from tests.conftest import bag


def rows(df):
    return bag(df.collect())


def test_filters_follow_three_valued_logic(spark):
    df = spark.createDataFrame([("NA", 1), (None, 1), ("na", None), ("X", 2), ("X", 2)],
                               "c string, n int")
    assert rows(flt.drop_equal(df, "c", "NA")) == bag([("na", None), ("X", 2), ("X", 2)])
    assert rows(flt.drop_placeholders(df, "c", ["NA", "X"])) == bag([("na", None)])
    assert rows(flt.drop_null(df, "c")) == bag([("NA", 1), ("na", None), ("X", 2), ("X", 2)])
    assert rows(flt.keep_equal(df, {"c": "X", "n": 2})) == bag([("X", 2), ("X", 2)])
    assert rows(flt.keep_range(df, "n", 2)) == bag([("X", 2), ("X", 2)])
    assert rows(flt.keep_range(df, "n", None, 1)) == bag([("NA", 1), (None, 1)])
    assert rows(flt.keep_range(df, "n", 1, 1)) == bag([("NA", 1), (None, 1)])
    assert rows(flt.drop_like(df, "c", "NA")) == bag([("na", None), ("X", 2), ("X", 2)])
    assert rows(flt.keep_like(df, "c", "%A")) == bag([("NA", 1)])
    assert flt.project(df, ["n", "c"]).columns == ["n", "c"] and flt.project(df, ["n"]).count() == 5


def test_any_like_null_does_not_block_other_column(spark):
    df = spark.createDataFrame([(None, "DAMAGED 4"), ("DAMAGED 5", None), (None, None)],
                               "a string, b string")
    assert rows(flt.keep_any_like(df, ["a", "b"], ["%4%"])) == bag([(None, "DAMAGED 4")])
    got = flt.keep_all(df, [F.col("b").isNotNull(), F.col("a").isNull() | F.col("a").like("%5%")])
    assert rows(got) == bag([(None, "DAMAGED 4")])


def test_joins_multiply_and_never_match_null(spark):
    left = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (None, 1, "n")],
                                 "CRASH_ID bigint, UNIT_NBR int, x string")
    right = spark.createDataFrame([(1, 1, "p"), (1, 1, "q"), (1, 1, "r"), (None, 1, "m")],
                                  "CRASH_ID bigint, UNIT_NBR int, y string")
    joined = jn.join_on_keys(left, right, ["CRASH_ID", "UNIT_NBR"])
    assert joined.count() == 6 and joined.columns == ["CRASH_ID", "UNIT_NBR", "x", "y"]
    assert rows(jn.shared_keys(left, right, "CRASH_ID")) == bag([(1,)])
    third = spark.createDataFrame([(1, 1, "z"), (1, 1, "w")], "CRASH_ID bigint, UNIT_NBR int, z string")
    assert jn.join_chain([left, right, third], ["CRASH_ID", "UNIT_NBR"]).count() == 12
    safe = jn.join_null_safe(left, right.select("CRASH_ID", "y"), ["CRASH_ID"])
    assert rows(safe.where(F.col("CRASH_ID").isNull()).select("x", "y")) == bag([("n", "m")])


def test_keep_top_values_uses_basis_and_ties(spark):
    df = spark.createDataFrame([("R",), ("R",), ("B",), ("B",), ("G",), ("NA",), ("NA",), ("NA",),
                                (None,)], "c string")
    kept = jn.keep_top_values(df, "c", 1, exclude=("NA",))
    assert rows(kept) == bag([("R",), ("R",), ("B",), ("B",)])
    basis = df.where(F.col("c") == "G")
    assert rows(jn.keep_top_values(df, "c", 1, basis=basis)) == bag([("G",)])


def test_aggregates(spark):
    df = spark.createDataFrame([(None, 1, 2), (None, None, 5), (1, 3, 4), (1, 3, 4), (2, None, 1)],
                               "k bigint, a int, b int")
    assert agg.count_rows(df.where("false"), "n").collect()[0][0] == 0
    assert agg.count_distinct_rows(df, ["k"], "n").collect()[0][0] == 3
    assert rows(agg.distinct_rows(df, ["k"])) == bag([(None,), (1,), (2,)])
    assert rows(agg.count_by(df, "k", "n")) == bag([(None, 2), (1, 2), (2, 1)])
    assert rows(agg.count_pairs(df, "k", "a", "n")) == bag(
        [(None, 1, 1), (None, None, 1), (1, 3, 2), (2, None, 1)])
    assert rows(agg.sum_by(df, "k", ["a", "b"], "s")) == bag([(None, 3), (1, 14), (2, None)])
    stages = agg.stage_counts({"all": df, "keyed": df.where(F.col("k").isNotNull())})
    assert rows(stages) == bag([("all", 5), ("keyed", 3)])


def test_rankings_dense_with_ties_and_null_last(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", None), ("e", 1)],
                               "k string, n bigint")
    assert rows(rk.rank_overall(df, "n", "r")) == bag(
        [("a", 5, 1), ("b", 5, 1), ("c", 3, 2), ("e", 1, 3), ("d", None, 4)])
    assert rows(rk.leaders(df, "n", "r")) == bag([("a", 5, 1), ("b", 5, 1)])
    assert rows(rk.top_ranks(df, "n", 2, "r")) == bag([("a", 5, 1), ("b", 5, 1), ("c", 3, 2)])
    assert rows(rk.rank_band(df, "n", 2, 3, "r")) == bag([("c", 3, 2), ("e", 1, 3)])
    g = spark.createDataFrame([("x", "a", 2), ("x", "b", 2), ("x", "c", 1), (None, "d", 1)],
                              "g string, k string, n bigint")
    assert rows(rk.group_leaders(g, "g", "n")) == bag([("x", "a", 2), ("x", "b", 2), (None, "d", 1)])
    assert rows(rk.rank_within(g, "g", "n", "r").select("k", "r")) == bag(
        [("a", 1), ("b", 1), ("c", 2), ("d", 1)])
    assert rows(rk.top_ranks_within(g, "g", "n", 1, "r").select("k")) == bag([("a",), ("b",), ("d",)])
