"""Counts and sums that always return tables.

Grouped aggregates run as a partial aggregate before the shuffle and a final
one after it, so a hot key (one postal code holding a tenth of all rows) is
combined map-side and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """Row count as a one-row table; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULLs compare equal."""
    return df.select(*cols).distinct()


def count_distinct_rows(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Exact number of distinct ``cols`` combinations; NULL counts as a value."""
    return count_rows(distinct_rows(df, cols), name)


def count_by(df: DataFrame, key: str | Sequence[str], name: str) -> DataFrame:
    """Frequency table: one row per key value (NULL a group), rows counted."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_pairs(df: DataFrame, group: str, item: str, name: str) -> DataFrame:
    """Two-key frequency table in long form; no rows for unseen pairs."""
    return count_by(df, [group, item], name)


def sum_by(df: DataFrame, key: str, cols: Sequence[str], name: str) -> DataFrame:
    """Sums a row-wise total of ``cols`` per group.

    A row with any NULL addend adds nothing, and a group whose rows all have
    one gives NULL: this is ``sum(a + b)``, not ``sum(a) + sum(b)``.
    """
    total = None
    for c in cols:
        term = F.col(c).cast("bigint")
        total = term if total is None else total + term
    return df.groupBy(key).agg(F.sum(total).alias(name))


def stage_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of named stages as ``(stage, row_count)``, one job for all."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(stage).alias("stage"), "row_count")
             for stage, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
