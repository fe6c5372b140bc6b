"""Calendar helpers on time-zone-free crash timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(col), "month")


def day_of_week(c: str | Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    col = F.col(c) if isinstance(c, str) else c
    return F.dayofweek(col)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``, exact to the microsecond."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", b, a) / F.lit(3_600_000_000.0)
