"""Version merges: order-free, idempotent, and as-of snapshots."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.operators.versions import (
    append_reduced, as_of, best_versions, compact, latest_versions, read_merged, read_reduced)
from tests.conftest import bag

# Report versions made up for the test, one of them resent.
ROWS = [(1, 1, dt.datetime(2023, 1, 1), "a"), (1, 3, dt.datetime(2023, 1, 2), "c"),
        (1, 2, dt.datetime(2023, 5, 1), "b"), (2, 1, dt.datetime(2023, 6, 1), "x"),
        (2, 1, dt.datetime(2023, 6, 1), "x")]
SCHEMA = "CRASH_ID bigint, RPT_SEQ_NBR int, RPT_RECEIVED_TS timestamp_ntz, NOTE string"


def test_latest_versions_ignore_arrival(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert bag(latest_versions(df).select("CRASH_ID", "RPT_SEQ_NBR", "NOTE").collect()) == bag(
        [(1, 3, "c"), (2, 1, "x")])


def test_as_of_cutoff(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = as_of(df, "2023-03-01 00:00:00").select("CRASH_ID", "RPT_SEQ_NBR").collect()
    assert bag(got) == bag([(1, 3)])
    assert bag(as_of(df, "2030-01-01 00:00:00").collect()) == bag(latest_versions(df).collect())


def highest(df):
    return best_versions(df, "CRASH_ID", [F.col("RPT_SEQ_NBR")])


def scratch():
    return tempfile.mkdtemp(prefix="crashlens-merge-") + "/t"


def test_merged_in_any_order_and_replayed_gives_same_table(spark):
    a, b = scratch(), scratch()
    for rows in (ROWS[:2], ROWS[2:], ROWS[:2]):
        append_reduced(spark, a, spark.createDataFrame(rows, SCHEMA), highest)
    for rows in (ROWS[2:], ROWS[:2]):
        append_reduced(spark, b, spark.createDataFrame(rows, SCHEMA), highest)
    df = spark.createDataFrame(ROWS, SCHEMA)
    expected = bag(latest_versions(df).collect())
    assert bag(read_reduced(spark, a, highest).select(*df.columns).collect()) == expected
    assert bag(read_reduced(spark, b, highest).select(*df.columns).collect()) == expected


def test_merge_with_null_key_group(spark):
    path, schema = scratch(), "county string, n bigint"

    def reduce(df):
        return df.groupBy("county").agg(F.max("n").alias("n"))

    for rows in ([("A", 1), (None, 2)], [("A", 3), (None, 1)], []):
        append_reduced(spark, path, spark.createDataFrame(rows, schema), reduce)
    assert bag(read_reduced(spark, path, reduce).collect()) == bag([("A", 3), (None, 2)])


def test_append_then_compact_keeps_the_folded_table(spark):
    path = scratch()
    for rows in (ROWS[:2], ROWS[2:], ROWS[:2], []):
        append_reduced(spark, path, spark.createDataFrame(rows, SCHEMA), highest)
    expected = bag(latest_versions(spark.createDataFrame(ROWS, SCHEMA)).collect())
    assert read_merged(spark, path).count() == 4
    assert bag(read_reduced(spark, path, highest).collect()) == expected
    compact(spark, path, highest)
    assert read_merged(spark, path).count() == 2
    assert bag(read_reduced(spark, path, highest).collect()) == expected
    append_reduced(spark, path, spark.createDataFrame(ROWS[:1], SCHEMA), highest)
    assert bag(read_reduced(spark, path, highest).collect()) == expected


def test_updates_are_computed_once(spark):
    path, computed = scratch(), spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    for _ in range(2):
        rows = spark.sparkContext.parallelize(ROWS, 1).map(counted)
        append_reduced(spark, path, spark.createDataFrame(rows, SCHEMA), highest)
    assert computed.value == 2 * len(ROWS)
    assert read_merged(spark, path).count() == 4


def test_failed_compaction_leaves_the_table(spark):
    path = scratch()
    append_reduced(spark, path, spark.createDataFrame(ROWS, SCHEMA), highest)

    def failing(df):
        return highest(df).withColumn("NOTE", F.raise_error(F.lit("made up for the test")))

    with pytest.raises(Exception, match="made up"):
        compact(spark, path, failing)
    assert read_reduced(spark, path, highest).count() == 2
    compact(spark, path, highest)
    assert read_merged(spark, path).count() == 2


def test_merging_nothing_gives_an_empty_table(spark):
    path = scratch()
    append_reduced(spark, path, spark.createDataFrame([], SCHEMA), highest)
    assert read_reduced(spark, path, highest).collect() == []
    compact(spark, path, highest)
    assert read_reduced(spark, path, highest).columns == ["CRASH_ID", "RPT_SEQ_NBR",
                                                         "RPT_RECEIVED_TS", "NOTE"]
