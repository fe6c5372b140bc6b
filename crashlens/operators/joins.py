"""Equi-joins on crash keys.

Spark picks the join algorithm: a side below the broadcast threshold is
broadcast after adaptive execution has measured it, anything larger is a
shuffled sort-merge join, and skewed partitions are split by adaptive skew
handling. Only value sets are broadcast by hint, after measuring their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.aggregates import count_by
from crashlens.operators.ranking import top_ranks
from crashlens.session import stored


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on a composite key; keys appear once; duplicates multiply."""
    return left.join(right, list(keys), "inner")


def shared_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` present on both sides.

    Written as a semi join of the distinct left keys, so neither side's
    repeats multiply rows and the right side is never materialised in full.
    """
    return (left.select(key).where(F.col(key).isNotNull()).distinct()
            .join(right.select(key), key, "left_semi"))


def join_chain(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-joins several frames on one composite key, keeping the fan-out."""
    out = frames[0]
    for nxt in frames[1:]:
        out = out.join(nxt, list(keys), "inner")
    return out


#: Value sets up to this many bytes are sent to every task.
BROADCAST_BYTES = 8 << 20


def keep_values(df: DataFrame, values: DataFrame, col: str) -> DataFrame:
    """Keeps rows of ``df`` whose ``col`` is among ``values``, without moving ``df`` if possible.

    The planner cannot tell that the result of an aggregation is small, and would
    shuffle ``df`` by ``col``, where one value may hold most rows. So the values are
    stored and measured first: a small set is broadcast, a larger one joined.
    """
    values = stored(values.select(col), "values")
    size = values.agg(F.sum(F.octet_length(F.col(col).cast("string")) + 16)).first()[0] or 0
    return df.join(F.broadcast(values) if size <= BROADCAST_BYTES else values, col,
                   "left_semi").select(*df.columns)


def top_values(basis: DataFrame, col: str, k: int, exclude: Sequence[str] = ()) -> DataFrame:
    """The values of ``col`` among the ``k`` most frequent in ``basis``, ties kept.

    NULL and the ``exclude`` texts never qualify. The result has one column.
    """
    real = basis.where(F.col(col).isNotNull())
    if exclude:
        real = real.where(~F.col(col).isin(list(exclude)))
    ranked = top_ranks(count_by(real, col, "__n"), "__n", k, "__rank")
    return ranked.select(col)


def keep_top_values(df: DataFrame, col: str, k: int, exclude: Sequence[str] = (),
                    basis: DataFrame | None = None) -> DataFrame:
    """Keeps rows of ``df`` whose ``col`` is among the top ``k`` values of ``basis``.

    The value set is found first, then ``df`` is filtered where it lies.
    """
    basis = df if basis is None else basis
    return keep_values(df, top_values(basis, col, k, exclude), col)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
                   ) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the keys appear once.

    Used to bring group-level results back to their groups when a NULL group
    key (an unknown county) is a group of its own. Spark still plans it as an
    equi-join, so it shuffles or broadcasts like any other.
    """
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])
