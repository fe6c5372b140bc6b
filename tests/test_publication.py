"""Amendments, public persons, crash summaries and patterns on small made-up tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from itertools import combinations

from crashlens.plans.amendments import crash_amendment_log
from crashlens.plans.patterns import fatal_circumstance_patterns
from crashlens.plans.publication import crash_summary_table, publish_persons
from tests.conftest import bag, table

DAY = dt.datetime(2023, 7, 1, 9, 5)


def test_amendments_field_by_field(spark):
    cols = ["CRASH_ID", "RPT_SEQ_NBR", "RPT_RECEIVED_TS", "CRASH_DATE", "CRASH_SPEED_LIMIT",
            "LATITUDE", "INVESTIGATOR_NARRATIVE"]
    rows = [(1, 1, DAY, DAY, 30, 1.0, "a"), (1, 4, dt.datetime(2022, 1, 1), DAY, None, 1.0, "a "),
            (1, 4, dt.datetime(2022, 1, 1), DAY, None, 1.0, "a "),
            (1, 6, DAY, DAY + dt.timedelta(microseconds=70), None, 1.00000001, "A"),
            (2, 1, DAY, DAY, 30, None, None), (2, 2, DAY, DAY, 30, None, None), (3, 5, DAY, DAY, 1, 1.0, "")]
    got = crash_amendment_log(table(spark, "crashes", rows, cols)).collect()
    assert bag(got) == bag([
        (1, 4, "CRASH_SPEED_LIMIT", "30", None), (1, 4, "INVESTIGATOR_NARRATIVE", "a", "a "),
        (1, 6, "CRASH_DATE", "2023-07-01 09:05:00.000000", "2023-07-01 09:05:00.000070"),
        (1, 6, "LATITUDE", "1.000000", "1.000000"), (1, 6, "INVESTIGATOR_NARRATIVE", "a ", "A")])


def test_small_groups_are_withheld(spark):
    cols = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_AGE", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID",
            "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_ALC_RSLT_ID"]
    rows = [(1, 1, i, 20 + i % 10, None, "X", "DRIVER", "KILLED", None) for i in range(10)]
    rows += [(1, 2, i, None, "MALE", "X", "DRIVER", None, None) for i in range(9)]
    persons = table(spark, "persons", rows + rows, cols)
    crashes = table(spark, "crashes", [(1, 1, "Travis"), (1, 2, None)],
                    ["CRASH_ID", "RPT_SEQ_NBR", "RPT_CNTY_ID"])
    folder = tempfile.mkdtemp(prefix="crashlens-public-") + "/t"
    assert publish_persons(persons, crashes, folder) == 9
    assert bag(spark.read.parquet(folder).collect()) == bag(
        [(None, 20, None, "X", "DRIVER", "KILLED", None)] * 10)


def test_summary_does_not_multiply(spark):
    tables = [
        table(spark, "crashes", [(1, 1, DAY, "A", "x"), (1, 2, DAY, None, "y")],
              ["CRASH_ID", "RPT_SEQ_NBR", "CRASH_DATE", "RPT_CNTY_ID", "CRASH_SEV_ID"]),
        table(spark, "units", [(1, 1, "RED"), (1, 1, "BLU"), (1, 2, None)],
              ["CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID"]),
        table(spark, "persons", [(1, 1, 1, "KILLED"), (1, 1, 1, "POSSIBLE INJURY"), (1, 9, 1, "KILLED "),
                                 (1, 1, 2, "POSSIBLE INJURY"), (2, 1, 1, None), (None, 1, 1, "KILLED")],
              ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_INJRY_SEV_ID"]),
        table(spark, "charges", [(1, 1, 1, "S", None), (1, 1, 1, "S", "C1"), (3, 1, 1, None, None)],
              ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR"]),
        table(spark, "damages", [(1, "NONE"), (1, None), (1, "none"), (4, None)],
              ["CRASH_ID", "DAMAGED_PROPERTY"])]
    expected = bag([(1, DAY, None, "y", 2, 3, 1, 1, 2, 2), (2, None, None, None, 0, 1, 0, 0, 0, 0),
                    (3, None, None, None, 0, 0, 0, 0, 1, 0), (4, None, None, None, 0, 0, 0, 0, 0, 0)])
    assert bag(crash_summary_table(*tables).collect()) == expected
    assert bag(crash_summary_table(*[t.unionByName(t) for t in tables]).collect()) == expected


def test_patterns_match_all_subsets(spark):
    """200 crashes, so a pattern of exactly two crashes is just frequent enough."""
    crashes = [(i, 1, "K - FATAL INJURY" if i % 7 == 0 else "N", ["RAIN", "NA", None, "FOG"][i % 4],
                "DARK" if i in (3, 11) else "UNKNOWN") for i in range(200)]
    units = [(i, u, ["SPEED", "NONE", "ICE", None][(i + u) % 4], "SPEED" if i % 3 == 0 else "CODE 9")
             for i in range(0, 210) for u in range(1 + i % 3)]
    held = {}
    for i, _, sev, weather, light in crashes:
        items = {f"WEATHER={weather}", f"LIGHT={light}"} | {
            f"FACTOR={f}" for c, _, *fs in units if c == i for f in fs}
        items = sorted(x for x in items if x.split("=")[1] not in ("None", "NONE", "NA", "UNKNOWN"))
        for n in (1, 2, 3):
            for p in combinations(items, n):
                a, b = held.get(p, (0, 0))
                held[p] = a + 1, b + (sev != "N")
    share = sum(c[2] != "N" for c in crashes) / 200
    expected = bag([(" + ".join(p), a, b, b / a / share) for p, (a, b) in held.items() if a >= 2])
    got = fatal_circumstance_patterns(
        table(spark, "crashes", crashes + crashes[:9], ["CRASH_ID", "RPT_SEQ_NBR", "CRASH_SEV_ID",
                                                       "WTHR_COND_ID", "LIGHT_COND_ID"]),
        table(spark, "units", units + units[:9], ["CRASH_ID", "UNIT_NBR", "CONTRIB_FACTR_1_ID",
                                                 "CONTRIB_FACTR_2_ID"])).collect()
    assert bag(got) == expected
    assert any(r.crash_count == 2 for r in got)
