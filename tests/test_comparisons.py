"""Expected deaths and expected crash counts on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from crashlens.plans.comparisons import county_death_ratio, crash_count_nowcast
from tests.conftest import table

CRASH = ["CRASH_ID", "RPT_SEQ_NBR", "RPT_CNTY_ID", "CRASH_SPEED_LIMIT"]
PERSON = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_AGE", "PRSN_INJRY_SEV_ID"]
REPORT = ["CRASH_ID", "RPT_SEQ_NBR", "CRASH_DATE", "RPT_RECEIVED_TS"]


def test_expected_deaths_follow_the_risk_of_persons_alike(spark):
    crashes = table(spark, "crashes", [(1, 1, "X", 30), (1, 2, "A", 30), (2, 1, "B", 30),
                                       (3, 1, "C", -1), (4, 1, None, None)], CRASH)
    persons = table(spark, "persons", [
        (1, 1, 1, "DRIVER", 20, "KILLED"), (1, 1, 1, "DRIVER", 20, "KILLED"),
        (1, 1, 2, "DRIVER", 29, "NOT INJURED"),
        (2, 1, 1, "DRIVER", 25, "NOT INJURED"), (2, 1, 2, "DRIVER", 21, None),
        (2, 1, 3, "DRIVER", 21, "UNKNOWN"), (2, 2, 1, "DRIVER", 22, "NOT INJURED"),
        (3, 1, 1, None, None, "NOT INJURED"), (4, 1, 1, None, None, "NOT INJURED"),
        (9, 1, 1, "DRIVER", 20, "KILLED")], PERSON)
    rows = {r["RPT_CNTY_ID"]: r for r in county_death_ratio(persons, crashes).collect()}
    assert set(rows) == {"A", "B", "C", None}
    a, b = rows["A"], rows["B"]
    assert (a["person_count"], a["deaths"], a["expected_deaths"], a["death_ratio"]) == (2, 1, 0.5, 2.0)
    # Exact limits of a Poisson count of 1 are 0.025 and 5.57; of 0, 0 and 3.69.
    assert a["ci_low"] * 0.5 == pytest.approx(0.013, abs=0.002)
    assert a["ci_high"] * 0.5 == pytest.approx(5.57, abs=0.02)
    assert (b["deaths"], b["expected_deaths"], b["death_ratio"], b["ci_low"]) == (0, 0.5, 0.0, 0.0)
    assert b["ci_high"] * 0.5 == pytest.approx(3.69, abs=0.05)
    for county in ("C", None):
        assert tuple(rows[county])[1:] == (1, 0, 0.0, None, None, None)


def reported(crash, month, arrived, version=1, day=3):
    return (crash, version, dt.datetime(2023, month, day), dt.datetime(2023, arrived, 20))


def test_recent_months_grow_as_older_ones_did(spark):
    rows = [reported(1, 10, 10), reported(2, 10, 11), reported(3, 10, 12),
            reported(4, 11, 11), reported(5, 11, 12), reported(6, 12, 12), reported(7, 12, 12),
            # Amended later, and moved from November to December by the amendment.
            reported(8, 11, 12), reported(8, 12, 12, version=2),
            # Not known by the cutoff.
            (9, 1, dt.datetime(2023, 12, 5), dt.datetime(2024, 1, 1))]
    found = {r["crash_month"].month: tuple(r)[1:] for r in crash_count_nowcast(
        table(spark, "crashes", rows, REPORT)).collect()}
    # From no delay to one month: (2 + 2) / (1 + 1); from one month to two: 3 / 2.
    assert found == {10: (3, 3.0), 11: (2, 3.0), 12: (3, pytest.approx(9.0))}


def test_empty_tables_give_no_rows(spark):
    crashes = table(spark, "crashes", [], [*CRASH, "CRASH_DATE", "RPT_RECEIVED_TS"])
    assert crash_count_nowcast(crashes).count() == 0
    assert county_death_ratio(table(spark, "persons", [], PERSON), crashes).count() == 0
