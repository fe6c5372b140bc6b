"""Run the streaming jobs over the files under a folder until they are caught up.

Each function starts its query with an available-now trigger in a fresh
folder below the shared checkpoint folder, waits for it, compacts keyed
tables to one stored row per key, and returns the sink's content. ``files``
is the number of files in a batch. Pointing the same query at the same
checkpoint again resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.versions import compact
from crashlens.session import fresh_dir
from crashlens.streaming import counters, crash_versions
from crashlens.streaming.sources import read_stream


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def crash_versions_dedup(spark: SparkSession, source: str, files: int = 1) -> DataFrame:
    table, ckpt = _folders(spark, "stream_versions")
    crash_versions.start_version_dedup(read_stream(spark, source, "crashes", files), table, ckpt
                                       ).awaitTermination()
    return spark.read.parquet(table)


def current_crash_upsert(spark: SparkSession, source: str, files: int = 1) -> DataFrame:
    table, ckpt = _folders(spark, "stream_current")
    crash_versions.start_current_upsert(read_stream(spark, source, "crashes", files), table, ckpt
                                        ).awaitTermination()
    compact(spark, table, crash_versions.latest_crash)
    return crash_versions.read_table(spark, table, crash_versions.latest_crash)


def daily_county_crash_counts(spark: SparkSession, source: str, files: int = 1) -> DataFrame:
    table, ckpt = _folders(spark, "stream_daily_counts")
    crash_versions.start_daily_county_counts(read_stream(spark, source, "crashes", files), table,
                                             ckpt).awaitTermination()
    compact(spark, table, crash_versions.largest_count)
    return crash_versions.read_table(spark, table, crash_versions.largest_count)


def fatal_crash_alerts(spark: SparkSession, source: str, files: int = 1) -> DataFrame:
    table, ckpt = _folders(spark, "stream_alerts")
    crash_versions.start_fatal_alerts(read_stream(spark, source, "crashes", files), table, ckpt
                                      ).awaitTermination()
    compact(spark, table, crash_versions.earliest_fatal)
    return crash_versions.read_table(spark, table, crash_versions.earliest_fatal).select(
        "CRASH_ID", "CRASH_DATE", "first_fatal_received")


def male_fatal_crash_count(spark: SparkSession, source: str, files: int = 1) -> DataFrame:
    table, ckpt = _folders(spark, "stream_male_fatal")
    counters.start_male_fatal_count(read_stream(spark, source, "persons", files), table, ckpt
                                    ).awaitTermination()
    return crash_versions.read_table(spark, table, counters.largest_male_count)


def speeding_make_counts(spark: SparkSession, charges_source: str, units: DataFrame,
                         files: int = 1) -> DataFrame:
    """Streams charges from ``charges_source`` against the static ``units`` table."""
    table, ckpt = _folders(spark, "stream_speeding")
    static = f"{table}-units"
    counters.units_by_key_and_make(units).write.parquet(static)
    counters.start_speeding_make_counts(read_stream(spark, charges_source, "charges", files),
                                        spark.read.parquet(static), table, ckpt
                                        ).awaitTermination()
    compact(spark, table, counters.largest_make_count)
    return crash_versions.read_table(spark, table, counters.largest_make_count)
