"""Changes between editions of the reports on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from crashlens.plans.editions import REPORT_COLUMNS, records_as_of, report_edition_changes
from tests.conftest import table


def records(spark, **rows):
    return {name: table(spark, name, [tuple(r.get(c) for c in cols) for r in rows.get(name, [])],
                        list(cols)) for name, cols in REPORT_COLUMNS.items()}


def test_answers_that_appear_grow_or_lose_their_rank(spark):
    crashes = table(spark, "crashes", [(1, dt.datetime(2023, 7, 1)), (1, dt.datetime(2023, 9, 1)),
                                       (2, dt.datetime(2023, 7, 1, 0, 0, 1))],
                    ["CRASH_ID", "RPT_RECEIVED_TS"])
    person = {"UNIT_NBR": 1, "PRSN_ALC_RSLT_ID": "Positive", "PRSN_ETHNICITY_ID": "WHITE"}
    new = records(spark, persons=[
        {**person, "CRASH_ID": 1, "DRVR_ZIP": "a"}, {**person, "CRASH_ID": 1, "DRVR_ZIP": "c"},
        {**person, "CRASH_ID": 1, "DRVR_ZIP": "c"}, {**person, "CRASH_ID": 2, "DRVR_ZIP": "a"},
        {**person, "CRASH_ID": 2, "DRVR_ZIP": "a"}, {**person, "CRASH_ID": 3, "DRVR_ZIP": "b"}],
        units=[{"CRASH_ID": c, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": s} for c, s in ((1, None), (2, "BUS"))])
    changes = report_edition_changes(records_as_of(new, crashes, "2023-07-01 00:00:00"), new)
    assert changes.columns == ["report", "item", "detail", "old_count", "new_count", "old_rank",
                               "new_rank"]
    assert {tuple(r) for r in changes.collect()} == {
        ("analysis5", "BUS", "WHITE", None, 2, None, None),
        ("analysis6", "a", None, 1, 3, 2, 1), ("analysis6", "b", None, None, 1, None, 3),
        ("analysis6", "c", None, 2, 2, 1, 2)}
    assert report_edition_changes(new, new).count() == 0
