"""Exact medians per group without gathering a group into one task.

``percentile`` keeps every value of a group in one aggregation buffer, which
breaks when one group (a county) holds a third of all rows. Here the median
is found in two passes instead:

1. per group, the row count ``n`` and an approximate band ``[lo, hi]`` around
   the middle ranks from ``percentile_approx``, whose rank error is bounded by
   ``n / accuracy``;
2. one aggregation over the values up to ``hi`` that counts, per group, the
   values below the band (one cell) and each distinct value inside it. Only
   those cells (a tiny share of the group) are ranked, by a running sum.

The middle values are then read off by rank. A group whose band misses a
middle rank (not possible within the sketch's guarantee) falls back to the
exact ``percentile`` for that group alone. The values are persisted once and
shared by both passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import join_null_safe


def exact_median_by(df: DataFrame, group: Sequence[str], value: str, name: str,
                    count_name: str | None = None, accuracy: int = 100_000) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    NULL values are ignored; a NULL group key is a group of its own.
    ``count_name`` adds the number of non-NULL values.
    """
    keys = list(group)
    vals = (df.select(*keys, F.col(value).cast("double").alias("__v"))
            .where(F.col("__v").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK))
    eps = 3.0 / accuracy
    stats = (vals.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("__n"),
                  F.percentile_approx("__v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)],
                                      accuracy).alias("__q"))
             .select(*keys, "__n", F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi"),
                     F.floor((F.col("__n") + 1) / 2).cast("long").alias("__k1"),
                     (F.floor(F.col("__n") / 2) + 1).cast("long").alias("__k2")))
    tagged = join_null_safe(vals, stats.select(*keys, "__lo", "__hi"), keys)
    cells = (tagged.where(F.col("__v") <= F.col("__hi"))
             .groupBy(*keys, F.when(F.col("__v") >= F.col("__lo"), F.col("__v")).alias("__b"))
             .agg(F.count(F.lit(1)).alias("__c")))
    w = (Window.partitionBy(*keys).orderBy(F.col("__b").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, 0))
    ranked = (join_null_safe(cells, stats.select(*keys, "__k1", "__k2"), keys)
              .withColumn("__cum", F.sum("__c").over(w)))
    in_band = F.col("__b").isNotNull()
    picks = (ranked.groupBy(*keys)
             .agg(F.min(F.when(in_band & (F.col("__cum") >= F.col("__k1")), F.col("__b")))
                  .alias("__m1"),
                  F.min(F.when(in_band & (F.col("__cum") >= F.col("__k2")), F.col("__b")))
                  .alias("__m2"),
                  F.min(F.when(in_band, F.col("__cum") - F.col("__c") + 1)).alias("__first")))
    found = (join_null_safe(stats.select(*keys, "__n", "__k1"), picks, keys, "left")
             .withColumn("__ok", F.coalesce(F.col("__m1").isNotNull() & F.col("__m2").isNotNull()
                                            & (F.col("__first") <= F.col("__k1")), F.lit(False))))
    good = found.where("__ok").select(*keys, "__n",
                                      ((F.col("__m1") + F.col("__m2")) / 2).alias(name))
    missed = found.where(~F.col("__ok")).select(*keys)
    fallback = (join_null_safe(vals, missed, keys, "left_semi").groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("__n"), F.percentile("__v", 0.5).alias(name)))
    out = good.unionByName(fallback)
    if count_name:
        return out.withColumnRenamed("__n", count_name)
    return out.drop("__n")
