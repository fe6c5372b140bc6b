"""Streaming jobs over arriving crash report versions.

* ``start_version_dedup``: an append-only table with each version once,
  however late its copies arrive (state keeps every version key seen).
* ``start_current_upsert``: the current-crash table, highest version wins.
* ``start_daily_county_counts``: running crash counts per county and day from
  original versions, each crash once.
* ``start_fatal_alerts``: one alert per crash the first time a version marks
  it fatal, refined to the earliest received fatal version.

Merged tables are kept merge-on-read: each micro-batch appends its rows
reduced per key, so a batch costs what its own rows cost; readers fold the
appended rows with the same idempotent reducer (``read_table``), and every
``compact_every`` batches the table is compacted to one row per key.
Keyed state grows with the number of keys, so a long-running deployment
should use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.values import FATAL_SEVERITY
from crashlens.operators.versions import best_versions, read_reduced
from crashlens.schema import VERSION_KEY
from crashlens.streaming.sinks import COMPACT_EVERY, merge_batch
from crashlens.streaming.sources import start


def dedup_versions(source: DataFrame) -> DataFrame:
    """Drops resent copies of a version; the first copy of each version passes."""
    return source.dropDuplicates(list(VERSION_KEY))


def start_version_dedup(source: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Appends each distinct version once to the parquet table at ``sink`` (exactly once)."""
    writer = (dedup_versions(source).writeStream.format("parquet").option("path", sink)
              .outputMode("append"))
    return start(writer, checkpoint, trigger)


def latest_crash(df: DataFrame) -> DataFrame:
    """One row per crash: the highest version."""
    return best_versions(df, "CRASH_ID", [F.col("RPT_SEQ_NBR")])


def start_current_upsert(source: DataFrame, target: str, checkpoint: str,
                         trigger: dict | None = None, compact_every: int = COMPACT_EVERY
                         ) -> StreamingQuery:
    """Upserts each batch into the current-crash table at ``target`` keyed by ``CRASH_ID``.

    Read the table with ``read_table(spark, target, latest_crash)``.
    """
    merge = merge_batch(target, latest_crash, compact_every)
    return start(source.writeStream.foreachBatch(merge), checkpoint, trigger)


def daily_county_counts(source: DataFrame) -> DataFrame:
    """Running count of crashes per county and crash day, from original versions only."""
    originals = source.where(F.col("RPT_SEQ_NBR") == 1).dropDuplicates(["CRASH_ID"])
    return originals.groupBy("RPT_CNTY_ID", F.to_date("CRASH_DATE").alias("crash_day")).agg(
        F.count(F.lit(1)).alias("crash_count"))


DAILY_KEYS = ["RPT_CNTY_ID", "crash_day"]


def largest_count(df: DataFrame) -> DataFrame:
    """Per county and day, the largest running count seen (counts only grow)."""
    return df.groupBy(*DAILY_KEYS).agg(F.max("crash_count").alias("crash_count"))


def start_daily_county_counts(source: DataFrame, table: str, checkpoint: str,
                              trigger: dict | None = None, compact_every: int = COMPACT_EVERY
                              ) -> StreamingQuery:
    """Keeps the table at ``table`` equal to the running counts.

    Updated counts only grow, so folding by the largest count per key is
    the same as replacing it, and a replayed batch changes nothing. Read the
    table with ``read_table(spark, table, largest_count)``.
    """
    merge = merge_batch(table, largest_count, compact_every, one_per_key=True)
    writer = daily_county_counts(source).writeStream.outputMode("update").foreachBatch(merge)
    return start(writer, checkpoint, trigger)


def earliest_fatal(df: DataFrame) -> DataFrame:
    """Per crash, the fatal version received first (lower version on a tie)."""
    received = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                F.col("first_fatal_received"))
    best = F.min(F.struct(received.alias("r"), F.col("fatal_version").alias("v"),
                          F.col("CRASH_DATE").alias("d"), F.col("first_fatal_received").alias("t")))
    return df.groupBy("CRASH_ID").agg(best.alias("__b"), F.min("alert_batch").alias("alert_batch")
                                      ).select("CRASH_ID", F.col("__b.d").alias("CRASH_DATE"),
                                               F.col("__b.t").alias("first_fatal_received"),
                                               F.col("__b.v").alias("fatal_version"),
                                               "alert_batch")


def start_fatal_alerts(source: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None, compact_every: int = COMPACT_EVERY
                       ) -> StreamingQuery:
    """Maintains the alert table at ``table``: one row per crash ever marked fatal.

    ``alert_batch`` is the batch in which the crash first appeared fatal, so
    the alerts raised by batch N are the rows with ``alert_batch = N``, each
    crash exactly once, also when batches are replayed after a restart. A
    later non-fatal amendment never withdraws an alert. Read the table with
    ``read_table(spark, table, earliest_fatal)``.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        fatal = batch.where(F.col("CRASH_SEV_ID") == FATAL_SEVERITY).select(
            "CRASH_ID", "CRASH_DATE", F.col("RPT_RECEIVED_TS").alias("first_fatal_received"),
            F.col("RPT_SEQ_NBR").alias("fatal_version"), F.lit(batch_id).cast("long")
            .alias("alert_batch"))
        merge_batch(table, earliest_fatal, compact_every)(fatal, batch_id)

    return start(source.writeStream.foreachBatch(merge), checkpoint, trigger)


def read_table(spark: SparkSession, path: str, reduce) -> DataFrame:
    """A merge-on-read streaming table, folded to one row per key by ``reduce``."""
    return read_reduced(spark, path, reduce)
