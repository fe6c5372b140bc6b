"""Streaming counters kept current while person and charge records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.plans.reports import KEY, speeding_charges
from crashlens.streaming.sinks import COMPACT_EVERY, merge_batch
from crashlens.streaming.sources import start


def male_fatal_crash_count(source: DataFrame) -> DataFrame:
    """Distinct crashes with a male person row showing exactly one death, as a running count."""
    crashes = (source.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") == 1))
               .select("CRASH_ID").dropDuplicates(["CRASH_ID"]))
    return crashes.groupBy().agg(F.count(F.lit(1)).alias("MALE_KILLED_COUNT"))


def largest_male_count(df: DataFrame) -> DataFrame:
    """The largest running count seen (the count only grows)."""
    return df.agg(F.max("MALE_KILLED_COUNT").alias("MALE_KILLED_COUNT"))


def start_male_fatal_count(source: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None, compact_every: int = COMPACT_EVERY
                           ) -> StreamingQuery:
    """Keeps the one-row table at ``table`` equal to the running count.

    Read it with ``read_table(spark, table, largest_male_count)``.
    """
    merge = merge_batch(table, largest_male_count, compact_every)
    writer = male_fatal_crash_count(source).writeStream.outputMode("complete").foreachBatch(merge)
    return start(writer, checkpoint, trigger)


def units_by_key_and_make(units: DataFrame) -> DataFrame:
    """Unit rows counted per unit key and make: the static side of the charge join."""
    return (units.where(F.col("CRASH_ID").isNotNull())
            .groupBy(*KEY, "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("__units")))


def speeding_make_counts(charges: DataFrame, unit_counts: DataFrame) -> DataFrame:
    """Running speeding charges per make: each charge once per matching units row."""
    joined = speeding_charges(charges).select(*KEY).join(unit_counts, KEY, "inner")
    return joined.groupBy("VEH_MAKE_ID").agg(F.sum("__units").cast("bigint")
                                             .alias("speeding_charges"))


def largest_make_count(df: DataFrame) -> DataFrame:
    """Per make, the largest running count seen (counts only grow)."""
    return df.groupBy("VEH_MAKE_ID").agg(F.max("speeding_charges").alias("speeding_charges"))


def start_speeding_make_counts(charges: DataFrame, unit_counts: DataFrame, table: str,
                               checkpoint: str, trigger: dict | None = None,
                               compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keeps the table at ``table`` equal to the running per-make counts.

    ``unit_counts`` should be a stored table (see ``units_by_key_and_make``)
    so each micro-batch joins a compact, already aggregated side. Read the
    table with ``read_table(spark, table, largest_make_count)``.
    """
    merge = merge_batch(table, largest_make_count, compact_every)
    writer = (speeding_make_counts(charges, unit_counts).writeStream.outputMode("update")
              .foreachBatch(merge))
    return start(writer, checkpoint, trigger)
