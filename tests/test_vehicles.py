"""Master records of vehicles on made-up sightings."""

from __future__ import annotations

import datetime as dt

from crashlens.plans import vehicles
from crashlens.plans.vehicles import vehicle_master_records
from tests.conftest import table

UNIT = ["CRASH_ID", "UNIT_NBR", "VIN", "VEH_MAKE_ID", "VEH_MOD_YEAR", "VEH_BODY_STYL_ID",
        "VEH_COLOR_ID", "VEH_LIC_STATE_ID"]
A, B, C = "1HGCM82633A004352", "1HGCM82633A004353", "1HGCM82633A004354"


def merged(spark, units):
    crashes = [(i, 1, dt.datetime(2020, 1, i)) for i in range(1, 6)] + [(1, 2, dt.datetime(2021, 1, 1))]
    found = vehicle_master_records(table(spark, "units", units, UNIT), table(
        spark, "crashes", crashes, ["CRASH_ID", "RPT_SEQ_NBR", "CRASH_DATE"]))
    assert found.columns == ["VIN", "VEH_MAKE_ID", "VEH_MOD_YEAR", "VEH_BODY_STYL_ID", "VEH_COLOR_ID",
                             "VEH_LIC_STATE_ID", "crash_count", "contradictory"]
    return {r["VIN"]: tuple(r)[1:] for r in found.collect()}


def test_each_attribute_is_merged_by_itself(spark):
    found = merged(spark, [
        # Most crashes win, however often a row is repeated within one crash.
        (2, 1, A, "FORD", 2001, "SEDAN", "RED", "TX"), (3, 1, A, "FORD", 2001, "SEDAN", "BLU", "NA"),
        *[(1, n, A, "FORD", 2001, "TRUCK", "BLU", None) for n in (1, 2, 2, 3)],
        # One crash each: the later crash by its latest version, then the smaller value.
        (1, 1, B, "KIA", 998, "b", "BLK", "98"), (2, 1, B, "BMW", 1999, "a", "WHI", "OTHER STATE"),
        # Crashes without a report are earliest; equal ones fall back on the smallest value.
        (8, 1, C, "GMC", 2010, "b", None, "UNKNOWN"), (9, 1, C, "GMC", 998, "B", None, "TX"),
        (9, 1, C, "NA", 9999, "B", "99", "OK"), (5, 1, C, "GMC", 99, None, None, "AR")])
    assert found == {
        A: ("FORD", 2001, "SEDAN", "BLU", "TX", 3, False),
        B: ("KIA", 998, "b", "BLK", None, 2, True),
        C: ("GMC", 998, "B", None, "AR", 3, True)}


def test_malformed_numbers_and_empty_tables(spark):
    bad = [None, "", A[:-1], A + "1", A.lower(), A[:-1] + "O", A + "\n", "NA"]
    assert merged(spark, [(1, i, v, "FORD", 2000, "x", "y", "z") for i, v in enumerate(bad)]) == {}
    assert merged(spark, []) == {}
    nothing = [(1, 1, A, "UNKNOWN", 98, None, "NA", "OTHER")]
    assert merged(spark, nothing) == {A: (None, None, None, None, None, 1, False)}


def test_sightings_are_taken_apart_by_more_tasks_in_a_larger_table(spark, monkeypatch, capsys):
    monkeypatch.setattr(vehicles, "TASK_ROWS", 2)
    units = table(spark, "units", [(i, 1, A, "FORD", 2001, "SEDAN", "RED", "TX") for i in range(21)],
                  UNIT)
    crashes = table(spark, "crashes", [], ["CRASH_ID", "RPT_SEQ_NBR", "CRASH_DATE"])
    found = vehicle_master_records(units, crashes)
    found.explain()
    assert ", 11), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert [tuple(r) for r in found.collect()] == [(A, "FORD", 2001, "SEDAN", "RED", "TX", 21, False)]
