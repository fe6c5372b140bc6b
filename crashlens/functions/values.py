"""Value tests on raw crash-record text columns.

Category columns arrive untrimmed and with case variants, so every test here
is exact and case-sensitive unless its name says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crash severity label of a fatal crash.
FATAL_SEVERITY = "K - FATAL INJURY"

# Person injury labels from least to most severe.
INJURY_ORDER = ("NOT INJURED", "POSSIBLE INJURY", "SUSPECTED MINOR INJURY",
                "SUSPECTED SERIOUS INJURY", "KILLED")

# Person types that mark a driver.
DRIVER_TYPES = ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")

# VIN: 17 characters, capital letters other than I, O and Q, or digits.
VIN_PATTERN = r"^[A-HJ-NPR-Z0-9]{17}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_real(c: str | Column, placeholders: Iterable[str]) -> Column:
    """True when the value is not NULL and none of the exact placeholder texts."""
    col = _col(c)
    values = list(placeholders)
    return col.isNotNull() & ~col.isin(values) if values else col.isNotNull()


def contains(c: str | Column, text: str) -> Column:
    """Case-sensitive substring test; NULL for a NULL value, so a filter drops it."""
    return _col(c).contains(text)


def severity_level(c: str | Column) -> Column:
    """Position of an injury label in ``INJURY_ORDER`` (1 = least), NULL otherwise."""
    col = _col(c)
    expr = None
    for level, label in enumerate(INJURY_ORDER, start=1):
        expr = (F.when(col == label, F.lit(level)) if expr is None
                else expr.when(col == label, F.lit(level)))
    return expr


def severity_label(level: str | Column) -> Column:
    """Inverse of ``severity_level``."""
    col = _col(level)
    expr = None
    for lvl, label in enumerate(INJURY_ORDER, start=1):
        expr = (F.when(col == lvl, F.lit(label)) if expr is None
                else expr.when(col == lvl, F.lit(label)))
    return expr


def vin_is_well_formed(c: str | Column) -> Column:
    """True for a 17-character VIN of allowed characters; NULL for a NULL VIN."""
    return _col(c).rlike(VIN_PATTERN)
