"""Dense rankings and top-k with ties.

"Top k" means the k highest distinct scores with every tie, never a row
limit. Rankings are applied to aggregated group counts, not raw rows. A rank
bound is a literal filter right above the window, so Spark plans a
``WindowGroupLimit`` on both sides of the shuffle and only candidate rows
leave each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(df: DataFrame, measure: str, name: str, group: Sequence[str] = ()) -> DataFrame:
    order = F.col(measure).desc_nulls_last()
    w = Window.partitionBy(*group).orderBy(order) if group else Window.orderBy(order)
    return df.withColumn(name, F.dense_rank().over(w).cast("int"))


def rank_overall(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Appends a descending dense rank over the whole table; NULL ranks last."""
    return _ranked(df, measure, name)


def rank_within(df: DataFrame, group: str | Sequence[str], measure: str, name: str
                ) -> DataFrame:
    """The same dense rank, restarted for each group (NULL one group)."""
    keys = [group] if isinstance(group, str) else list(group)
    return _ranked(df, measure, name, keys)


def leaders(df: DataFrame, measure: str, name: str) -> DataFrame:
    """All rows with the highest score, with a rank column holding 1."""
    return _ranked(df, measure, name).where(F.col(name) == 1)


def top_ranks(df: DataFrame, measure: str, k: int, name: str) -> DataFrame:
    """Rows with dense rank 1 to ``k``, every tie included."""
    return _ranked(df, measure, name).where(F.col(name) <= k)


def rank_band(df: DataFrame, measure: str, lo: int, hi: int, name: str) -> DataFrame:
    """Rows with dense rank ``lo`` to ``hi`` inclusive."""
    return _ranked(df, measure, name).where(F.col(name).between(lo, hi))


def top_ranks_within(df: DataFrame, group: str | Sequence[str], measure: str, k: int,
                     name: str) -> DataFrame:
    """Per group, rows with dense rank 1 to ``k``, ties included."""
    return rank_within(df, group, measure, name).where(F.col(name) <= k)


def group_leaders(df: DataFrame, group: str | Sequence[str], measure: str) -> DataFrame:
    """The highest-scoring rows of each group, ties kept, without a rank column."""
    tmp = "__group_rank"
    return rank_within(df, group, measure, tmp).where(F.col(tmp) == 1).drop(tmp)
