"""The safety reports on a small hand-worked dataset with ties, NULLs and placeholders."""

from __future__ import annotations

import pytest

from crashlens.plans import reports
from tests.conftest import bag, table

# Hand-worked rows made up for the test: ties, NULLs, placeholders and case variants.
UNIT_COLS = ["CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID",
             "VEH_LIC_STATE_ID", "TOT_INJRY_CNT", "DEATH_CNT", "FIN_RESP_TYPE_ID",
             "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"]
UNITS = [
    (1, 1, "FORD", "PASSENGER CAR, 4-DOOR", "RED", "TX", 7, 2, "LIABILITY INSURANCE", "DAMAGED 4", None),
    (1, 2, "HONDA", "MOTORCYCLE", "BLU", "TX", 8, 0, "LIABILITY INSURANCE", "NA", "DAMAGED 4"),
    (2, 1, "GMC", "POLICE MOTORCYCLE", "RED", "OK", 7, 0, "LIABILITY INSURANCE", "DAMAGED 5", "NA"),
    (3, 1, "KIA", "NA", "NA", "TX", 6, 0, "SURETY BOND", "DAMAGED 4", "NA"),
    (4, 1, "JEEP", "PICKUP", "RED", "NA", 5, 0, "LIABILITY INSURANCE", "DAMAGED 4", "NA"),
    (5, 1, "MAZDA", "PICKUP", "BLU", "TX", 4, 1, "LIABILITY INSURANCE", None, "DAMAGED 4"),
    (6, 1, "LEXUS", "motorcycle", "RED", "TX", None, 1, None, None, None),
    (7, 1, "NA", "VAN", "RED", "TX", 20, 0, "NA", "NA", "NA"),
]
PERSON_COLS = ["CRASH_ID", "UNIT_NBR", "PRSN_GNDR_ID", "DEATH_CNT", "PRSN_ETHNICITY_ID",
               "PRSN_ALC_RSLT_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP"]
PERSONS = [
    (1, 1, "MALE", 1, "WHITE", "Positive", "Texas", "CLASS C", "78521"),
    (1, 1, "MALE", 1, "HISPANIC", "Positive", "NA", "NA", "78521"),
    (1, 2, "FEMALE", 0, "BLACK", "Positive", "Texas", "UNLICENSED", "07030"),
    (2, 1, "MALE", 2, "UNKNOWN", "POSITIVE", "Texas", "CLASS M", "76010"),
    (3, 1, "FEMALE", 1, "WHITE", "Positive", "Ohio", "CLASS C", None),
    (4, 1, "FEMALE", 0, "WHITE", "Negative", "Unknown", "CLASS C", "76010"),
    (5, 1, "MALE", 1, "WHITE", "Positive", "Texas", None, "79936"),
    (5, 1, "FEMALE", 0, "ASIAN", None, None, "UNLICENSED", "79936"),
    (7, 1, "FEMALE", 0, None, "NA", "Unknown", "CLASS C", None),
    (None, 1, "MALE", 1, "WHITE", "Negative", "Texas", "CLASS C", "78521"),
]
CHARGES = [(1, 1, "SPEEDING"), (1, 1, "UNSAFE SPEED"), (1, 2, "SPEEDING"), (2, 1, "speeding"),
           (3, 1, "SPEEDING"), (4, 1, "SPEEDING"), (5, 1, "SPEEDING"), (7, 1, "SPEEDING"),
           (9, 1, "SPEEDING")]
DAMAGES = [(1, "NONE"), (1, "FENCE - NO DAMAGE"), (2, "NONE"), (3, "NONE"), (5, "NO DAMAGE"),
           (5, "GUARDRAIL")]


@pytest.fixture(scope="module")
def t(spark):
    return {
        "units": table(spark, "units", UNITS, UNIT_COLS),
        "persons": table(spark, "persons", PERSONS, PERSON_COLS),
        "charges": table(spark, "charges", CHARGES, ["CRASH_ID", "UNIT_NBR", "CHARGE"]),
        "damages": table(spark, "damages", DAMAGES, ["CRASH_ID", "DAMAGED_PROPERTY"]),
    }


def test_male_fatal_crash_count_counts_null_crash_once_and_misses_two(t):
    assert bag(reports.male_fatal_crash_count(t["persons"]).collect()) == bag([(3,)])


def test_motorcycle_count_is_case_sensitive_substring(t):
    assert bag(reports.motorcycle_unit_count(t["units"]).collect()) == bag([(2,)])


def test_female_state_leaders_keep_ties_and_drop_placeholders(t):
    got = reports.female_license_state_leaders(t["persons"]).collect()
    assert bag(got) == bag([("Ohio", 1, 1), ("Texas", 1, 1)])


def test_make_rank_band_ties_and_null_total_last(t):
    got = reports.make_casualty_rank_band(t["units"]).collect()
    assert bag(got) == bag([("JEEP", 5, 5), ("MAZDA", 5, 5), ("LEXUS", None, 6)])


def test_body_style_top_ethnicity_keeps_ties_and_placeholder_styles(t):
    got = reports.body_style_top_ethnicity(t["units"], t["persons"]).collect()
    assert bag(got) == bag([("PASSENGER CAR, 4-DOOR", "WHITE", 1),
                            ("PASSENGER CAR, 4-DOOR", "HISPANIC", 1), ("MOTORCYCLE", "BLACK", 1),
                            ("NA", "WHITE", 1), ("PICKUP", "WHITE", 2)])


def test_alcohol_zip_ranks_persons_with_exact_label(t):
    got = reports.alcohol_zip_top5(t["persons"]).collect()
    assert bag(got) == bag([("78521", 2, 1), ("07030", 1, 2), ("79936", 1, 2)])


def test_insured_damage_count(t):
    got = reports.insured_damage_crash_count(t["units"], t["damages"]).collect()
    assert bag(got) == bag([(2,)])


def test_speeding_make_top5_keeps_fanout(t):
    got = reports.speeding_make_top5(t["units"], t["charges"], t["persons"]).collect()
    assert bag(got) == bag([("FORD", 4, 1), ("NA", 1, 2)])


def test_color_and_state_rankings(t):
    assert bag(reports.color_top10(t["units"]).collect()) == bag([("RED", 5, 1), ("BLU", 2, 2)])
    assert bag(reports.plate_state_top25(t["units"]).collect()) == bag([("TX", 6, 1), ("OK", 1, 2)])


def test_person_extract_keeps_all_male_rows(t):
    got = reports.person_extract(t["persons"]).collect()
    assert len(got) == 5 and all(r["PRSN_GNDR_ID"] == "MALE" for r in got)


def test_empty_inputs(t):
    empty_p = t["persons"].where("false")
    empty_u = t["units"].where("false")
    assert reports.male_fatal_crash_count(empty_p).collect()[0][0] == 0
    assert reports.motorcycle_unit_count(empty_u).collect()[0][0] == 0
    assert reports.insured_damage_crash_count(empty_u, t["damages"]).collect()[0][0] == 0
    assert reports.female_license_state_leaders(empty_p).collect() == []
    assert reports.speeding_make_top5(empty_u, t["charges"], t["persons"]).collect() == []
    assert reports.make_casualty_rank_band(empty_u).collect() == []
    assert reports.body_style_top_ethnicity(empty_u, t["persons"]).collect() == []
    assert reports.alcohol_zip_top5(empty_p).collect() == []
    assert reports.color_top10(empty_u).collect() == []
    assert reports.plate_state_top25(empty_u).collect() == []
