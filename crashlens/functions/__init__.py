"""Column expressions shared by the crash jobs."""

from crashlens.functions.values import (
    FATAL_SEVERITY, INJURY_ORDER, contains, is_real, severity_level, vin_is_well_formed)
from crashlens.functions.calendar import day_of_week, hours_between, month_start

__all__ = ["FATAL_SEVERITY", "INJURY_ORDER", "contains", "is_real", "severity_level",
           "vin_is_well_formed", "day_of_week", "hours_between", "month_start"]
