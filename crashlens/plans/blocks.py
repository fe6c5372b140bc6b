"""The generic building blocks applied to the crash tables.

Each function here is one operator from ``crashlens.operators`` in the form
the safety reports use it, with the report's literals as defaults. They are
useful on their own as extracts and as checks that an operator keeps its
meaning (ties, NULL keys, repeated rows) on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.operators import aggregates as agg
from crashlens.operators import filters as flt
from crashlens.operators import joins as jn
from crashlens.operators import ranking as rk
from crashlens.plans.reports import (
    KEY, STATE_PLACEHOLDERS, body_style_ethnicity_counts, insured_level4_units,
    licensed_persons, no_damage_notes, speeding_charges)

# Row filters ---------------------------------------------------------------


def project_columns(persons: DataFrame) -> DataFrame:
    """Person rows narrowed to their unit key and ethnicity; every row kept."""
    return flt.project(persons, ["CRASH_ID", "UNIT_NBR", "PRSN_ETHNICITY_ID"])


PROJECT_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_ETHNICITY_ID FROM persons"


def keep_equal(persons: DataFrame) -> DataFrame:
    """Person rows of males with a death count of exactly one."""
    return flt.keep_equal(persons, {"PRSN_GNDR_ID": "MALE", "DEATH_CNT": 1})


KEEP_EQUAL_SQL = "SELECT * FROM persons WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1"


def drop_equal(units: DataFrame) -> DataFrame:
    """Unit rows whose colour is anything but the placeholder ``NA`` (NULL dropped)."""
    return flt.drop_equal(units, "VEH_COLOR_ID", "NA")


DROP_EQUAL_SQL = "SELECT * FROM units WHERE VEH_COLOR_ID <> 'NA'"


def drop_placeholders(persons: DataFrame) -> DataFrame:
    """Person rows whose licence state is a real value."""
    return flt.drop_placeholders(persons, "DRVR_LIC_STATE_ID", STATE_PLACEHOLDERS)


DROP_PLACEHOLDERS_SQL = ("SELECT * FROM persons "
                         "WHERE DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other')")


def keep_like(units: DataFrame) -> DataFrame:
    """Unit rows whose body style contains ``MOTORCYCLE``."""
    return flt.keep_like(units, "VEH_BODY_STYL_ID", "%MOTORCYCLE%")


KEEP_LIKE_SQL = "SELECT * FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'"


def drop_like(persons: DataFrame) -> DataFrame:
    """Person rows whose licence class is anything but exactly ``UNLICENSED``."""
    return flt.drop_like(persons, "DRVR_LIC_CLS_ID", "UNLICENSED")


DROP_LIKE_SQL = "SELECT * FROM persons WHERE DRVR_LIC_CLS_ID NOT LIKE 'UNLICENSED'"


def drop_null(persons: DataFrame) -> DataFrame:
    """Person rows that carry a driver postal code."""
    return flt.drop_null(persons, "DRVR_ZIP")


DROP_NULL_SQL = "SELECT * FROM persons WHERE DRVR_ZIP IS NOT NULL"


def keep_any_like(units: DataFrame) -> DataFrame:
    """Unit rows where either damage scale text contains ``4``."""
    return flt.keep_any_like(units, ["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"], ["%4%"])


KEEP_ANY_LIKE_SQL = ("SELECT * FROM units "
                     "WHERE VEH_DMAG_SCL_1_ID LIKE '%4%' OR VEH_DMAG_SCL_2_ID LIKE '%4%'")


def keep_all(units: DataFrame) -> DataFrame:
    """Insured unit rows with a damage scale text containing ``4``."""
    return insured_level4_units(units)


KEEP_ALL_SQL = ("SELECT * FROM units WHERE FIN_RESP_TYPE_ID LIKE '%INSURANCE%' "
                "AND (VEH_DMAG_SCL_1_ID LIKE '%4%' OR VEH_DMAG_SCL_2_ID LIKE '%4%')")


def keep_range(units: DataFrame, lo: int | None = 1, hi: int | None = None) -> DataFrame:
    """Unit rows with ``lo <= DEATH_CNT <= hi``; by default at least one death."""
    return flt.keep_range(units, "DEATH_CNT", lo, hi)


KEEP_RANGE_SQL = "SELECT * FROM units WHERE DEATH_CNT >= 1"

# Joins ---------------------------------------------------------------------


def join_on_keys(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Each unit row paired with each person row of the same crash and unit."""
    return jn.join_on_keys(units.select(*KEY, "VEH_BODY_STYL_ID"),
                           persons.select(*KEY, "PRSN_ETHNICITY_ID"), KEY)


JOIN_ON_KEYS_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
"""


def shared_keys(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crash numbers found among insured level-4 units and among no-damage notes."""
    return jn.shared_keys(insured_level4_units(units), no_damage_notes(damages), "CRASH_ID")


SHARED_KEYS_SQL = """
SELECT DISTINCT CRASH_ID FROM units
WHERE CRASH_ID IS NOT NULL AND FIN_RESP_TYPE_ID LIKE '%INSURANCE%'
  AND (VEH_DMAG_SCL_1_ID LIKE '%4%' OR VEH_DMAG_SCL_2_ID LIKE '%4%')
  AND CRASH_ID IN (SELECT CRASH_ID FROM damages
                   WHERE DAMAGED_PROPERTY LIKE '%NONE%' OR DAMAGED_PROPERTY LIKE '%NO DAMAGE%')
"""


def join_chain(units: DataFrame, charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Units, speeding charges and licensed persons joined on the unit key, fan-out kept."""
    return jn.join_chain([units.select(*KEY, "VEH_MAKE_ID"),
                          speeding_charges(charges).select(*KEY, "CHARGE"),
                          licensed_persons(persons).select(*KEY, "DRVR_LIC_CLS_ID")], KEY)


JOIN_CHAIN_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID, c.CHARGE, p.DRVR_LIC_CLS_ID
FROM units u JOIN charges c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
             JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE c.CHARGE LIKE '%SPEED%' AND p.DRVR_LIC_CLS_ID <> 'UNLICENSED'
"""


def keep_top_values(units: DataFrame, k: int = 10) -> DataFrame:
    """Unit rows whose colour is among the ``k`` most frequent real colours."""
    return jn.keep_top_values(units, "VEH_COLOR_ID", k, exclude=("NA",), basis=units)


KEEP_TOP_VALUES_SQL = """
SELECT * FROM units WHERE VEH_COLOR_ID IN (
  SELECT VEH_COLOR_ID FROM (
    SELECT VEH_COLOR_ID, dense_rank() OVER (ORDER BY count(*) DESC) AS r
    FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1) WHERE r <= 10)
"""

# Aggregates ----------------------------------------------------------------


def count_rows(persons: DataFrame) -> DataFrame:
    """Number of person rows as a one-row table."""
    return agg.count_rows(persons, "PERSON_ROW_COUNT")


COUNT_ROWS_SQL = "SELECT count(*) AS PERSON_ROW_COUNT FROM persons"


def distinct_rows(persons: DataFrame) -> DataFrame:
    """The distinct crash numbers among person rows, NULL once if present."""
    return agg.distinct_rows(persons, ["CRASH_ID"])


DISTINCT_ROWS_SQL = "SELECT DISTINCT CRASH_ID FROM persons"


def count_distinct_rows(persons: DataFrame) -> DataFrame:
    """How many distinct crash numbers appear among person rows, NULL counting once."""
    return agg.count_distinct_rows(persons, ["CRASH_ID"], "DISTINCT_CRASH_COUNT")


COUNT_DISTINCT_ROWS_SQL = ("SELECT count(*) AS DISTINCT_CRASH_COUNT "
                           "FROM (SELECT DISTINCT CRASH_ID FROM persons)")


def count_by(persons: DataFrame) -> DataFrame:
    """Person rows per driver licence state, NULL and placeholders as groups."""
    return agg.count_by(persons, "DRVR_LIC_STATE_ID", "PERSON_COUNT")


COUNT_BY_SQL = ("SELECT DRVR_LIC_STATE_ID, count(*) AS PERSON_COUNT FROM persons "
                "GROUP BY DRVR_LIC_STATE_ID")


def count_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Joined unit-person rows per (body style, ethnicity), NULLs as values."""
    return body_style_ethnicity_counts(units, persons, exclude=None, name="PAIR_COUNT")


COUNT_PAIRS_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS PAIR_COUNT
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
GROUP BY 1, 2
"""


def sum_by(units: DataFrame) -> DataFrame:
    """Injuries plus deaths per make, summed row by row."""
    return agg.sum_by(units, "VEH_MAKE_ID", ["TOT_INJRY_CNT", "DEATH_CNT"],
                      "TOTAL_INJRY_DEATH_CNT")


SUM_BY_SQL = ("SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) "
              "AS TOTAL_INJRY_DEATH_CNT FROM units GROUP BY VEH_MAKE_ID")

# Rankings ------------------------------------------------------------------


def rank_overall(units: DataFrame) -> DataFrame:
    """Every make with its injury-plus-death total and a dense rank, NULL last."""
    return rk.rank_overall(sum_by(units), "TOTAL_INJRY_DEATH_CNT", "TOTAL_INJRY_DEATH_CNT_RANK")


RANK_OVERALL_SQL = f"""
SELECT VEH_MAKE_ID, TOTAL_INJRY_DEATH_CNT,
       CAST(dense_rank() OVER (ORDER BY TOTAL_INJRY_DEATH_CNT DESC NULLS LAST) AS INT)
         AS TOTAL_INJRY_DEATH_CNT_RANK
FROM ({SUM_BY_SQL})
"""


def rank_within(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Pair counts ranked separately within each body style."""
    return rk.rank_within(count_pairs(units, persons), "VEH_BODY_STYL_ID", "PAIR_COUNT",
                          "PAIR_RANK")


RANK_WITHIN_SQL = f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY PAIR_COUNT DESC) AS INT)
          AS PAIR_RANK
FROM ({COUNT_PAIRS_SQL})
"""


def leaders(persons: DataFrame) -> DataFrame:
    """The licence state or states with the most person rows."""
    return rk.leaders(count_by(persons), "PERSON_COUNT", "PERSON_RANK")


LEADERS_SQL = f"""
SELECT DRVR_LIC_STATE_ID, PERSON_COUNT, 1 AS PERSON_RANK FROM ({COUNT_BY_SQL})
WHERE PERSON_COUNT = (SELECT max(PERSON_COUNT) FROM ({COUNT_BY_SQL}))
"""


def top_ranks(persons: DataFrame, k: int = 5) -> DataFrame:
    """Driver postal codes with the most person rows, dense ranks 1 to ``k``."""
    counts = agg.count_by(flt.drop_null(persons, "DRVR_ZIP"), "DRVR_ZIP", "PERSON_COUNT")
    return rk.top_ranks(counts, "PERSON_COUNT", k, "ZIP_RANK")


TOP_RANKS_SQL = """
SELECT * FROM (
  SELECT DRVR_ZIP, count(*) AS PERSON_COUNT,
         CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INT) AS ZIP_RANK
  FROM persons WHERE DRVR_ZIP IS NOT NULL GROUP BY 1)
WHERE ZIP_RANK <= 5
"""


def rank_band(units: DataFrame, lo: int = 5, hi: int = 15) -> DataFrame:
    """Makes ranked ``lo`` to ``hi`` by number of unit rows."""
    counts = agg.count_by(units, "VEH_MAKE_ID", "UNIT_COUNT")
    return rk.rank_band(counts, "UNIT_COUNT", lo, hi, "MAKE_RANK")


RANK_BAND_SQL = """
SELECT * FROM (
  SELECT VEH_MAKE_ID, count(*) AS UNIT_COUNT,
         CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INT) AS MAKE_RANK
  FROM units GROUP BY 1)
WHERE MAKE_RANK BETWEEN 5 AND 15
"""


def group_leaders(units: DataFrame) -> DataFrame:
    """For each plate state the most frequent colour or colours."""
    counts = agg.count_by(units, ["VEH_LIC_STATE_ID", "VEH_COLOR_ID"], "COLOR_COUNT")
    return rk.group_leaders(counts, "VEH_LIC_STATE_ID", "COLOR_COUNT")


GROUP_LEADERS_SQL = """
SELECT VEH_LIC_STATE_ID, VEH_COLOR_ID, COLOR_COUNT FROM (
  SELECT VEH_LIC_STATE_ID, VEH_COLOR_ID, count(*) AS COLOR_COUNT,
         dense_rank() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY count(*) DESC) AS r
  FROM units GROUP BY 1, 2)
WHERE r = 1
"""


