"""Approximate aggregates and sampling, each with a stated error bound.

All of them are single grouped aggregations with mergeable buffers
(HyperLogLog registers, quantile summaries), so they combine map-side and
never gather a group's rows in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: Sequence[str], col: str, name: str,
                       log_registers: int = 14) -> DataFrame:
    """Approximate distinct non-NULL ``col`` values per group, from one scan.

    A sketch keeps small sets exactly and larger ones in ``2 ** log_registers``
    registers, with a relative standard error below 1 % at the default.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(log_registers)))
    return df.groupBy(*group).agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(name))


def approx_quantiles_by(df: DataFrame, group: Sequence[str], col: str,
                        probs: Mapping[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``col`` per group, one output column per entry of ``probs``.

    Each value is taken from the data and its rank is within
    ``count / accuracy`` of the exact quantile's rank.
    """
    keys = list(group)
    names = list(probs)
    q = F.percentile_approx(F.col(col), [probs[n] for n in names], accuracy)
    out = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(q.alias("__q"))
    return out.select(*keys, *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def frequent_values(df: DataFrame, col: str, support: float, name: str) -> DataFrame:
    """Values of ``col`` holding at least ``support`` of the non-NULL rows, with counts.

    Counts are grouped aggregates combined map-side, so they are exact (an
    error of 0, within any error bound) and cost one shuffle of one row per
    value and partition. The total is a one-row aggregate joined on a
    constant key, which adaptive execution broadcasts.
    """
    real = df.where(F.col(col).isNotNull())
    counts = real.groupBy(col).agg(F.count(F.lit(1)).alias(name)).withColumn("__k", F.lit(1))
    total = real.agg(F.count(F.lit(1)).alias("__total")).withColumn("__k", F.lit(1))
    return (counts.join(total, "__k", "inner")
            .where(F.col(name) >= F.lit(support) * F.col("__total")).drop("__total", "__k"))


def _with_identity(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Rows with columns that tell every row apart, however the input is split into tasks.

    That is the place in its file where the source knows it, and otherwise
    the content and the number of the copy.
    """
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        df.select(*place)
    except AnalysisException:
        copies = Window.partitionBy(*df.columns).orderBy(F.lit(1))
        return df.withColumn("__copy", F.row_number().over(copies)), [
            *[F.col(c) for c in df.columns], F.col("__copy")]
    return df, place


def stratified_sample(df: DataFrame, stratum: Column, fractions: Mapping[str, float],
                      default: float, seed: int = 42) -> DataFrame:
    """Keeps each row independently with its stratum's probability.

    ``fractions`` maps stratum labels to keep probabilities; any other label
    or NULL uses ``default``. The draw is a hash of the seed and the row's identity, so
    the same input and seed give the same sample on any cluster, and a
    probability of 1 keeps every row of its stratum.
    """
    prob = F.lit(default)
    for label, p in fractions.items():
        prob = F.when(stratum == label, F.lit(p)).otherwise(prob)
    rows, identity = _with_identity(df)
    draw = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 40)) / float(1 << 40)
    return rows.where(draw < prob).select(*df.columns)
