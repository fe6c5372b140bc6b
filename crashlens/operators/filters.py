"""Projections and row filters.

Every filter follows SQL three-valued logic: a row is kept only when its
predicate is true, so a NULL in a tested column drops the row unless the test
is about NULL itself. All text comparisons are exact and case-sensitive.
Filters are plain ``where`` clauses, so Catalyst pushes them into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keeps the named columns in the given order; duplicate rows stay."""
    return df.select(*cols)


def keep_equal(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Keeps rows where every named column equals its literal."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def drop_equal(df: DataFrame, col: str, value: object) -> DataFrame:
    """Drops rows equal to ``value``; NULL rows go with them."""
    return df.where(F.col(col) != F.lit(value))


def drop_placeholders(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Drops the listed placeholder texts and NULL."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def keep_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keeps rows whose text matches a SQL ``LIKE`` pattern, case-sensitive."""
    return df.where(F.col(col).like(pattern))


def drop_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keeps rows whose text does not match ``pattern``; NULL rows are dropped."""
    return df.where(~F.col(col).like(pattern))


def drop_null(df: DataFrame, col: str) -> DataFrame:
    """Drops NULL only; placeholders stay."""
    return df.where(F.col(col).isNotNull())


def any_like(cols: Sequence[str], patterns: Sequence[str]) -> Column:
    """True when any column matches any pattern.

    The terms are OR-ed, so a NULL in one column does not block a match in
    another; a row with no match is NULL or false and is dropped by a filter.
    """
    cond = None
    for c in cols:
        for p in patterns:
            term = F.col(c).like(p)
            cond = term if cond is None else (cond | term)
    return cond


def keep_any_like(df: DataFrame, cols: Sequence[str], patterns: Sequence[str]) -> DataFrame:
    """Keeps a row when any column matches any pattern."""
    return df.where(any_like(cols, patterns))


def keep_all(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Keeps rows for which every predicate is true."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.where(cond)


def in_range(col: str, lo: float | None = None, hi: float | None = None) -> Column:
    """Inclusive numeric bounds; an omitted bound is open."""
    c = F.col(col)
    if lo is not None and hi is not None:
        return c.between(lo, hi)
    if lo is not None:
        return c >= lo
    if hi is not None:
        return c <= hi
    return c.isNotNull()


def keep_range(df: DataFrame, col: str, lo: float | None = None, hi: float | None = None
               ) -> DataFrame:
    """Keeps rows with ``lo <= value <= hi``; NULL values fail."""
    return df.where(in_range(col, lo, hi))
