"""Streaming jobs over small made-up report versions arriving in several files."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.operators import versions
from crashlens.schema import struct_of
from crashlens.streaming import counters, crash_versions, runs
from crashlens.streaming.sources import read_stream

D = dt.datetime


def crash(cid, seq, day, received, sev="N - NOT INJURED", county="Travis"):
    return (cid, seq, D(2023, 1, day, 8), received, county, "Austin", sev, 30, "CLEAR", "DAYLIGHT",
            30.2, -97.7, "made up for the test")


# Made-up versions: resent copies, a late amendment and a lower version arriving last.
BATCHES = [
    [crash(1, 1, 1, D(2023, 1, 2)), crash(2, 1, 1, D(2023, 1, 3), sev="K - FATAL INJURY")],
    [crash(1, 2, 1, D(2023, 3, 1), sev="K - FATAL INJURY"), crash(1, 1, 1, D(2023, 1, 2)),
     crash(3, 1, 2, D(2023, 1, 5), county=None)],
    [crash(2, 2, 1, D(2023, 2, 1)), crash(1, 1, 1, D(2023, 1, 2)),
     crash(3, 1, 2, D(2023, 1, 5), county=None), crash(4, 1, 2, D(2023, 1, 6), county=None)],
]


@pytest.fixture()
def arrivals(spark):
    base = tempfile.mkdtemp(prefix="crashlens-stream-")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, struct_of("crashes")).coalesce(1).write.parquet(
            f"{base}/in/batch={i}")
    return base


def test_dedup_appends_each_version_once_and_resumes(spark, arrivals):
    src = read_stream(spark, f"{arrivals}/in/batch=*", "crashes")
    crash_versions.start_version_dedup(src, f"{arrivals}/table", f"{arrivals}/ckpt").awaitTermination()
    crash_versions.start_version_dedup(src, f"{arrivals}/table", f"{arrivals}/ckpt").awaitTermination()
    got = sorted((r[0], r[1]) for r in spark.read.parquet(f"{arrivals}/table").collect())
    assert got == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 1)]


def test_upsert_keeps_highest_version_and_replay_changes_nothing(spark, arrivals):
    target = f"{arrivals}/current"
    for i in range(len(BATCHES)):
        q = crash_versions.start_current_upsert(
            read_stream(spark, f"{arrivals}/in/batch={i}", "crashes"), target,
            f"{arrivals}/ckpt{i}")
        q.awaitTermination()
    replay = crash_versions.start_current_upsert(
        read_stream(spark, f"{arrivals}/in/batch=1", "crashes"), target, f"{arrivals}/ckpt-replay")
    replay.awaitTermination()
    table = crash_versions.read_table(spark, target, crash_versions.latest_crash)
    got = {r["CRASH_ID"]: r["RPT_SEQ_NBR"] for r in table.collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: 1}


def test_daily_counts_count_each_original_once(spark, arrivals):
    src = read_stream(spark, f"{arrivals}/in/batch=*", "crashes", files_per_trigger=1)
    crash_versions.start_daily_county_counts(src, f"{arrivals}/daily", f"{arrivals}/ckpt",
                                             compact_every=2).awaitTermination()
    table = crash_versions.read_table(spark, f"{arrivals}/daily", crash_versions.largest_count)
    got = {(r[0], r[1].day): r[2] for r in table.collect()}
    assert got == {("Travis", 1): 2, (None, 2): 2}


def test_running_counts_are_appended_without_grouping_them_again(spark, arrivals, monkeypatch):
    grouped = []

    def largest_count(df):
        grouped.append(df)
        return df

    monkeypatch.setattr(crash_versions, "largest_count", largest_count)
    src = read_stream(spark, f"{arrivals}/in/batch=*", "crashes", files_per_trigger=1)
    crash_versions.start_daily_county_counts(src, f"{arrivals}/daily", f"{arrivals}/ckpt"
                                             ).awaitTermination()
    assert not grouped
    rows = versions.read_merged(spark, f"{arrivals}/daily").collect()
    assert sorted((r[0] or "", r[1].day, r[2]) for r in rows) == [
        ("", 2, 1), ("", 2, 2), ("Travis", 1, 2)]


def test_fatal_alerts_once_with_earliest_fatal_version(spark, arrivals):
    src = read_stream(spark, f"{arrivals}/in/batch=*", "crashes", files_per_trigger=1)
    crash_versions.start_fatal_alerts(src, f"{arrivals}/alerts", f"{arrivals}/ckpt"
                                      ).awaitTermination()
    rows = crash_versions.read_table(spark, f"{arrivals}/alerts", crash_versions.earliest_fatal).collect()
    got = {r["CRASH_ID"]: (r["first_fatal_received"], r["fatal_version"]) for r in rows}
    assert got == {1: (D(2023, 3, 1), 2), 2: (D(2023, 1, 3), 1)}
    assert len(rows) == 2


def test_male_fatal_count_and_speeding_counts(spark):
    base = tempfile.mkdtemp(prefix="crashlens-stream-")
    persons = spark.createDataFrame(
        [(1, 1, 1, "MALE", 1), (1, 1, 2, "MALE", 1), (None, 1, 1, "MALE", 1), (2, 1, 1, "MALE", 2),
         (3, 1, 1, "FEMALE", 1)],
        "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, PRSN_GNDR_ID string, DEATH_CNT int")
    for col in struct_of("persons").fieldNames():
        if col not in persons.columns:
            persons = persons.withColumn(col, F.lit(None).cast(struct_of("persons")[col].dataType))
    persons = persons.select(*struct_of("persons").fieldNames())
    persons.write.parquet(f"{base}/persons/a")
    persons.write.parquet(f"{base}/persons/b")
    counters.start_male_fatal_count(read_stream(spark, f"{base}/persons/*", "persons"),
                                    f"{base}/count", f"{base}/ckpt").awaitTermination()
    count = crash_versions.read_table(spark, f"{base}/count", counters.largest_male_count)
    assert count.collect()[0][0] == 2
    units = spark.createDataFrame([(1, 1, "FORD"), (1, 1, "FORD"), (2, 1, None)],
                                  "CRASH_ID bigint, UNIT_NBR int, VEH_MAKE_ID string")
    charges = spark.createDataFrame(
        [(1, 1, 1, "SPEEDING", "C1"), (2, 1, 1, "UNSAFE SPEED", None), (2, 1, 1, "speeding", None),
         (None, 1, 1, "SPEEDING", None)], struct_of("charges"))
    charges.write.parquet(f"{base}/charges/a")
    static = counters.units_by_key_and_make(units)
    counters.start_speeding_make_counts(read_stream(spark, f"{base}/charges/*", "charges"),
                                        static, f"{base}/speeding", f"{base}/ckpt2"
                                        ).awaitTermination()
    table = crash_versions.read_table(spark, f"{base}/speeding", counters.largest_make_count)
    got = {r[0]: r[1] for r in table.collect()}
    assert got == {"FORD": 2, None: 1}


def test_stopped_compaction_is_made_up_for_on_restart(spark, arrivals, monkeypatch):
    src = read_stream(spark, f"{arrivals}/in/batch=*", "crashes", files_per_trigger=1)
    paths = f"{arrivals}/current", f"{arrivals}/ckpt"

    def stopped(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(versions, "move_into_place", stopped)
        with pytest.raises(Exception, match="made up"):
            crash_versions.start_current_upsert(src, *paths, compact_every=2).awaitTermination()
    table = crash_versions.read_table(spark, paths[0], crash_versions.latest_crash)
    assert {r[0]: r[1] for r in table.collect()} == {1: 2, 2: 1, 3: 1}
    crash_versions.start_current_upsert(src, *paths, compact_every=2).awaitTermination()
    table = crash_versions.read_table(spark, paths[0], crash_versions.latest_crash)
    assert {r[0]: r[1] for r in table.collect()} == {1: 2, 2: 2, 3: 1, 4: 1}


def test_streams_in_which_nothing_qualifies(spark, arrivals):
    spark.createDataFrame([crash(9, 1, 1, D(2023, 1, 2))], struct_of("crashes")).write.parquet(
        f"{arrivals}/calm/a")
    spark.createDataFrame([(1, 1, 1, "NO LIGHTS", None)], struct_of("charges")).write.parquet(
        f"{arrivals}/charges/a")
    assert runs.fatal_crash_alerts(spark, f"{arrivals}/calm/*").collect() == []
    units = spark.createDataFrame([(1, 1, "FORD")], "CRASH_ID bigint, UNIT_NBR int, VEH_MAKE_ID string")
    assert runs.speeding_make_counts(spark, f"{arrivals}/charges/*", units).collect() == []
