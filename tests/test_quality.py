"""Quarantine splits and audits on small made-up rows.

All rows below are made up for the tests.
"""

from __future__ import annotations

from crashlens.plans import quality
from tests.conftest import bag


def test_unit_key_split(spark):
    units = spark.createDataFrame(
        [(1, 1, "RED"), (1, 1, "RED"), (2, 1, "RED"), (2, 1, "BLU"), (2, 1, "BLU"), (3, 1, None),
         (None, 1, "GRN"), (None, 1, "GRN")], "CRASH_ID bigint, UNIT_NBR int, VEH_COLOR_ID string")
    clean, quarantine, audit = quality.split_unit_keys(units)
    assert bag(clean.collect()) == bag([(1, 1, "RED"), (3, 1, None), (None, 1, "GRN")])
    assert bag(quarantine.collect()) == bag([(2, 1, "RED"), (2, 1, "BLU"), (2, 1, "BLU")])
    assert bag(audit.collect()) == bag([(1, 1, 2, 1), (2, 1, 3, 2), (None, 1, 2, 1)])
    assert bag(quality.unit_key_validation(units).collect()) == bag(audit.collect())


def test_orphan_tagging(spark):
    units = spark.createDataFrame([(1, 1), (1, 2), (None, 1)], "CRASH_ID bigint, UNIT_NBR int")
    persons = spark.createDataFrame([(1, 1, 1), (1, 3, 1), (1, 3, 1), (None, 1, 1)],
                                    "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int")
    tagged = quality.tag_orphans(units, persons)
    assert bag(tagged.collect()) == bag([(1, 1, 1, False), (1, 3, 1, True), (1, 3, 1, True),
                                         (None, 1, 1, True)])
    summary = quality.orphan_row_quarantine({"units": units, "persons": persons}, ["persons"])
    assert bag(summary.collect()) == bag([("persons", 1, 3, 2), ("persons", None, 1, 1)])


def test_invalid_code_rows_flag_fields(spark):
    # Made-up dictionary entries and unit rows with unlisted codes.
    codebook = spark.createDataFrame(
        [("VEH_COLOR_ID", "RED", "Red"), ("VEH_COLOR_ID", "NA", "n/a"), ("VEH_MAKE_ID", "FORD", "Ford")],
        "FIELD_NAME string, CODE_ID string, CODE_DESC string")
    units = spark.createDataFrame([(1, "RED", "FORD"), (2, "red", "FORD"), (3, None, "FORDD"),
                                   (4, "PNK", "KIA")], "CRASH_ID bigint, VEH_COLOR_ID string, VEH_MAKE_ID string")
    fields = quality.coded_fields(codebook, units)
    assert fields == ["VEH_COLOR_ID", "VEH_MAKE_ID"]
    got = {r["CRASH_ID"]: r["invalid_fields"] for r in quality.invalid_code_rows(units, codebook, fields).collect()}
    assert got == {2: ["VEH_COLOR_ID"], 3: ["VEH_MAKE_ID"], 4: ["VEH_COLOR_ID", "VEH_MAKE_ID"]}
    flagged = quality.invalid_code_rows(units, codebook, fields)
    assert {tuple(r) for r in quality.invalid_code_counts(flagged, fields).collect()} == {
        ("VEH_COLOR_ID", "red", 1), ("VEH_COLOR_ID", "PNK", 1), ("VEH_MAKE_ID", "FORDD", 1),
        ("VEH_MAKE_ID", "KIA", 1)}


def test_no_coded_fields_give_no_invalid_rows(spark):
    units = spark.createDataFrame([(1, "RED")], "CRASH_ID bigint, VEH_COLOR_ID string")
    codebook = spark.createDataFrame([], "FIELD_NAME string, CODE_ID string, CODE_DESC string")
    flagged = quality.invalid_code_rows(units, codebook, [])
    assert flagged.schema["invalid_fields"].dataType.simpleString() == "array<string>"
    counts = quality.invalid_code_counts(flagged, [])
    assert counts.columns == ["field_name", "code_value", "row_count"] and counts.count() == 0


def test_duplicate_audit_compares_whole_rows_or_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (2, "b")], "k int, v string")
    assert [tuple(r) for r in quality.duplicate_row_audit({"t": rows}, ["t"]).collect()] == [("t", 5, 3)]
    by_key = quality.duplicate_row_audit({"t": rows}, ["t"], keys={"t": ["k"]})
    assert [tuple(r) for r in by_key.collect()] == [("t", 5, 2)]
