"""Reading of codes and notes, on small rows made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.functions.values import VIN_PATTERN
from crashlens.plans.questions import insured_high_damage_crash_count


def test_notes_that_name_no_damage_keep_a_crash(spark):
    notes = ["none", "N/A", "No damage", None, "FENCE", "n/a - fence"]
    units = spark.createDataFrame(
        [(i, "LIABILITY INSURANCE", "DAMAGED 5", None) for i in range(len(notes) + 1)],
        "CRASH_ID bigint, FIN_RESP_TYPE_ID string, VEH_DMAG_SCL_1_ID string, "
        "VEH_DMAG_SCL_2_ID string")
    damages = spark.createDataFrame(list(enumerate(notes)),
                                    "CRASH_ID bigint, DAMAGED_PROPERTY string")
    # All but the two fences, and the crash without a note.
    assert insured_high_damage_crash_count(units, damages).first()[0] == 5


def test_vin_ends_with_its_last_character(spark):
    vin = "1HGCM82633A004352"
    rows = spark.createDataFrame([(vin,), (vin + "\n",), (vin + "0",)], "vin string")
    assert [r[0] for r in rows.select(F.col("vin").rlike(VIN_PATTERN)).collect()] == [
        True, False, False]
