"""Trends show falls to nothing, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from crashlens.plans.trends import county_severity_mix_shift, driver_zip_quarter_trend
from tests.conftest import table

CRASH = ["CRASH_ID", "RPT_SEQ_NBR", "CRASH_DATE", "RPT_CNTY_ID", "CRASH_SEV_ID"]


def test_a_postal_code_without_crashes_in_a_quarter_keeps_its_fall(spark):
    days = [dt.datetime(2022, 2, 1), dt.datetime(2022, 3, 1), dt.datetime(2022, 5, 1)]
    crashes = table(spark, "crashes", [(i, 1, d, None, None) for i, d in enumerate(days)], CRASH)
    persons = table(spark, "persons", [(0, "DRIVER", "a"), (1, "DRIVER", "a"), (2, "DRIVER", "b")],
                    ["CRASH_ID", "PRSN_TYPE_ID", "DRVR_ZIP"])
    first, second = dt.date(2022, 1, 1), dt.date(2022, 4, 1)
    assert {tuple(r) for r in driver_zip_quarter_trend(persons, crashes).collect()} == {
        ("a", first, 2, 0, 2), ("a", second, 0, 2, -2), ("b", second, 1, 0, 1)}


def test_a_severity_class_that_disappears_keeps_its_fall(spark):
    years = [(2020, "A", "K"), (2020, "A", None), (2021, "A", None), (2020, None, "K"), (2022, None, "K")]
    crashes = table(spark, "crashes", [(i, 1, dt.datetime(y, 6, 1), county, severity) for
                                       i, (y, county, severity) in enumerate(years)], CRASH)
    assert {tuple(r) for r in county_severity_mix_shift(crashes).collect()} == {
        ("A", 2020, "K", 1, 0.5, None), ("A", 2020, None, 1, 0.5, None),
        ("A", 2021, "K", 0, 0.0, 0.5), ("A", 2021, None, 1, 1.0, 0.5),
        (None, 2020, "K", 1, 1.0, None), (None, 2022, "K", 1, 1.0, None)}
