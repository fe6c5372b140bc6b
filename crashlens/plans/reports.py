"""The eight safety reports and the rankings they are built from.

Each report takes the tables it reads and returns one lazy DataFrame with the
report's column names; writing is left to ``crashlens.plans.batch``. The
definitions follow the questions as the original reports computed them:

* a crash counts as a male fatality when some male person row has
  ``DEATH_CNT = 1`` exactly (a 2 does not count);
* motorcycles are unit rows whose body style contains ``MOTORCYCLE``, with no
  deduplication and no look at charges;
* licence states, makes, ethnicities and postal codes are ranked by rows, not
  by distinct crashes;
* "damage level 4" is a damage-scale text that contains the character ``4``;
* "licensed" is any licence class other than exactly ``UNLICENSED``.

Ranks are dense ranks with every tie kept. Joins that only feed a count are
pre-aggregated per unit key on each side and multiplied after the join: the
result equals counting the joined rows, but the fan-out is never built and a
unit key with many rows is reduced map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import contains
from crashlens.operators.aggregates import count_by, count_rows, sum_by
from crashlens.operators.filters import any_like, drop_placeholders
from crashlens.operators.joins import keep_top_values, shared_keys, top_values
from crashlens.operators.ranking import group_leaders, leaders, rank_band, top_ranks
from crashlens.schema import UNIT_KEY

KEY = list(UNIT_KEY)

# Placeholder texts each report excludes, exactly as they appear in the data.
STATE_PLACEHOLDERS = ("NA", "Unknown", "Other")
MAKE_PLACEHOLDERS = ("NA", "UNKNOWN", "OTHER (EXPLAIN IN NARRATIVE)")
ETHNICITY_PLACEHOLDERS = ("NA", "UNKNOWN", "OTHER")


def male_fatal_crash_count(persons: DataFrame, gender: str = "MALE") -> DataFrame:
    """Distinct crashes with a person of ``gender`` whose death count is exactly 1.

    NULL ``CRASH_ID`` counts as one crash of its own. One row, 0 when none.
    """
    hits = persons.where((F.col("PRSN_GNDR_ID") == gender) & (F.col("DEATH_CNT") == 1))
    return count_rows(hits.select("CRASH_ID").distinct(), "MALE_KILLED_COUNT")


MALE_FATAL_CRASH_COUNT_SQL = """
SELECT count(*) AS MALE_KILLED_COUNT
FROM (SELECT DISTINCT CRASH_ID FROM persons WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1)
"""


def motorcycle_unit_count(units: DataFrame, text: str = "MOTORCYCLE") -> DataFrame:
    """Unit rows whose body style contains ``text`` (case-sensitive), repeats counted."""
    return count_rows(units.where(contains("VEH_BODY_STYL_ID", text)),
                      "TWO_WHEELERS_BOOKED_COUNT")


MOTORCYCLE_UNIT_COUNT_SQL = """
SELECT count(*) AS TWO_WHEELERS_BOOKED_COUNT FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'
"""


def female_license_state_leaders(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """Licence states with the most person rows of ``gender``, ties kept."""
    kept = drop_placeholders(persons.where(F.col("PRSN_GNDR_ID") == gender),
                             "DRVR_LIC_STATE_ID", STATE_PLACEHOLDERS)
    counts = count_by(kept, "DRVR_LIC_STATE_ID", "FEMALES_ACCIDENT_COUNT")
    return leaders(counts, "FEMALES_ACCIDENT_COUNT", "FEMALES_INVOLVED_HIGHEST_STATE")


FEMALE_LICENSE_STATE_LEADERS_SQL = """
SELECT DRVR_LIC_STATE_ID, n AS FEMALES_ACCIDENT_COUNT, CAST(r AS INT) AS FEMALES_INVOLVED_HIGHEST_STATE
FROM (SELECT DRVR_LIC_STATE_ID, count(*) AS n, dense_rank() OVER (ORDER BY count(*) DESC) AS r
      FROM persons
      WHERE PRSN_GNDR_ID = 'FEMALE' AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other')
      GROUP BY 1)
WHERE r = 1
"""


def make_casualty_rank_band(units: DataFrame, lo: int = 5, hi: int = 15) -> DataFrame:
    """Real makes ranked ``lo`` to ``hi`` by injuries plus deaths summed row by row.

    A row with a NULL injury or death count adds nothing, so its deaths are
    lost too; a make whose rows all have one has a NULL total, ranked last.
    """
    real = drop_placeholders(units, "VEH_MAKE_ID", MAKE_PLACEHOLDERS)
    totals = sum_by(real, "VEH_MAKE_ID", ["TOT_INJRY_CNT", "DEATH_CNT"], "TOTAL_INJRY_DEATH_CNT")
    return rank_band(totals, "TOTAL_INJRY_DEATH_CNT", lo, hi, "TOTAL_INJRY_DEATH_CNT_RANK")


MAKE_CASUALTY_RANK_BAND_SQL = """
SELECT VEH_MAKE_ID, n AS TOTAL_INJRY_DEATH_CNT, CAST(r AS INT) AS TOTAL_INJRY_DEATH_CNT_RANK
FROM (SELECT *, dense_rank() OVER (ORDER BY n DESC NULLS LAST) AS r
      FROM (SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS n FROM units
            WHERE VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN', 'OTHER (EXPLAIN IN NARRATIVE)') GROUP BY 1))
WHERE r BETWEEN 5 AND 15
"""


def body_style_ethnicity_counts(units: DataFrame, persons: DataFrame,
                                exclude: tuple[str, ...] = ETHNICITY_PLACEHOLDERS,
                                name: str = "TOTAL_CNT") -> DataFrame:
    """Joined unit-person rows per (body style, ethnicity), without building the join.

    Each side is first counted per unit key and value; the pair count is the
    sum over keys of the product of the two counts, which is exactly the
    number of joined rows. Persons with a NULL ethnicity or one of
    ``exclude`` are left out.
    """
    people = persons.where(F.col("CRASH_ID").isNotNull())
    if exclude is not None:
        people = drop_placeholders(people, "PRSN_ETHNICITY_ID", exclude)
    per_person_key = people.groupBy(*KEY, "PRSN_ETHNICITY_ID").agg(F.count(F.lit(1)).alias("__p"))
    per_unit_key = (units.where(F.col("CRASH_ID").isNotNull())
                    .groupBy(*KEY, "VEH_BODY_STYL_ID").agg(F.count(F.lit(1)).alias("__u")))
    joined = per_unit_key.join(per_person_key, KEY, "inner")
    return (joined.groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
            .agg(F.sum(F.col("__u") * F.col("__p")).alias(name)))


def body_style_top_ethnicity(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each body style the most frequent recorded ethnicity, ties kept.

    Placeholder ethnicities are dropped; placeholder body styles stay groups.
    """
    counts = body_style_ethnicity_counts(units, persons)
    return group_leaders(counts, "VEH_BODY_STYL_ID", "TOTAL_CNT").select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "TOTAL_CNT")


BODY_STYLE_TOP_ETHNICITY_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, n AS TOTAL_CNT
FROM (SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS n,
             dense_rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC) AS r
      FROM units JOIN persons USING (CRASH_ID, UNIT_NBR)
      WHERE PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN', 'OTHER') GROUP BY 1, 2)
WHERE r = 1
"""


def alcohol_zip_top5(persons: DataFrame, k: int = 5) -> DataFrame:
    """Driver postal codes with the most positive alcohol results, top ``k`` ranks.

    Codes compare as stored text; only the exact label ``Positive`` counts.
    """
    kept = persons.where(F.col("DRVR_ZIP").isNotNull() & (F.col("PRSN_ALC_RSLT_ID") == "Positive"))
    return top_ranks(count_by(kept, "DRVR_ZIP", "TOTAL_CRASH_COUNT"), "TOTAL_CRASH_COUNT", k,
                     "RANK")


ALCOHOL_ZIP_TOP5_SQL = """
SELECT DRVR_ZIP, n AS TOTAL_CRASH_COUNT, CAST(r AS INT) AS RANK
FROM (SELECT DRVR_ZIP, count(*) AS n, dense_rank() OVER (ORDER BY count(*) DESC) AS r
      FROM persons WHERE DRVR_ZIP IS NOT NULL AND PRSN_ALC_RSLT_ID = 'Positive' GROUP BY 1)
WHERE r <= 5
"""


def insured_level4_units(units: DataFrame, level_text: str = "4") -> DataFrame:
    """Insured unit rows whose either damage scale text contains ``level_text``."""
    return units.where(contains("FIN_RESP_TYPE_ID", "INSURANCE")
                       & any_like(["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"],
                                  [f"%{level_text}%"]))


def no_damage_notes(damages: DataFrame) -> DataFrame:
    """Property notes that say ``NONE`` or ``NO DAMAGE`` (case-sensitive)."""
    return damages.where(any_like(["DAMAGED_PROPERTY"], ["%NONE%", "%NO DAMAGE%"]))


def insured_damage_crash_count(units: DataFrame, damages: DataFrame, level_text: str = "4"
                               ) -> DataFrame:
    """Distinct crashes with an insured level-4 unit and a no-damage property note."""
    crashes = shared_keys(insured_level4_units(units, level_text), no_damage_notes(damages),
                          "CRASH_ID")
    return count_rows(crashes, "DISTINCT_CRASH_IDS_COUNT")


INSURED_DAMAGE_CRASH_COUNT_SQL = """
SELECT count(DISTINCT CRASH_ID) AS DISTINCT_CRASH_IDS_COUNT
FROM units
WHERE FIN_RESP_TYPE_ID LIKE '%INSURANCE%'
  AND (VEH_DMAG_SCL_1_ID LIKE '%4%' OR VEH_DMAG_SCL_2_ID LIKE '%4%')
  AND CRASH_ID IN (SELECT CRASH_ID FROM damages
                   WHERE DAMAGED_PROPERTY LIKE '%NONE%' OR DAMAGED_PROPERTY LIKE '%NO DAMAGE%')
"""


def color_top10(units: DataFrame, k: int = 10) -> DataFrame:
    """Most common vehicle colours over all unit rows, dense ranks 1 to ``k``."""
    kept = units.where(F.col("VEH_COLOR_ID") != "NA")
    return top_ranks(count_by(kept, "VEH_COLOR_ID", "VEH_COLOR_COUNT"), "VEH_COLOR_COUNT", k,
                     "TOP10_VEH_COLOR")


COLOR_TOP10_SQL = """
SELECT VEH_COLOR_ID, n AS VEH_COLOR_COUNT, CAST(r AS INT) AS TOP10_VEH_COLOR
FROM (SELECT VEH_COLOR_ID, count(*) AS n, dense_rank() OVER (ORDER BY count(*) DESC) AS r
      FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1)
WHERE r <= 10
"""


def plate_state_top25(units: DataFrame, k: int = 25) -> DataFrame:
    """Most common plate states over all unit rows, dense ranks 1 to ``k``."""
    kept = units.where(F.col("VEH_LIC_STATE_ID") != "NA")
    return top_ranks(count_by(kept, "VEH_LIC_STATE_ID", "VEH_STATE_COUNT"), "VEH_STATE_COUNT", k,
                     "TOP25_VEH_STATE")


PLATE_STATE_TOP25_SQL = """
SELECT VEH_LIC_STATE_ID, n AS VEH_STATE_COUNT, CAST(r AS INT) AS TOP25_VEH_STATE
FROM (SELECT VEH_LIC_STATE_ID, count(*) AS n, dense_rank() OVER (ORDER BY count(*) DESC) AS r
      FROM units WHERE VEH_LIC_STATE_ID <> 'NA' GROUP BY 1)
WHERE r <= 25
"""


def speeding_charges(charges: DataFrame) -> DataFrame:
    """Charge rows whose text contains ``SPEED`` (case-sensitive)."""
    return charges.where(contains("CHARGE", "SPEED"))


def licensed_persons(persons: DataFrame) -> DataFrame:
    """Person rows with a licence class other than exactly ``UNLICENSED``."""
    return persons.where(F.col("DRVR_LIC_CLS_ID") != "UNLICENSED")


def color_state_units(units: DataFrame, colors: int = 10, states: int = 25) -> DataFrame:
    """Unit rows among the top colours and top plate states, both ranked over all units."""
    kept = keep_top_values(units, "VEH_COLOR_ID", colors, exclude=("NA",))
    return keep_top_values(kept, "VEH_LIC_STATE_ID", states, exclude=("NA",), basis=units)


def speeding_fanout(units: DataFrame, charges: DataFrame, persons: DataFrame) -> DataFrame:
    """How many rows the join of all three tables gives per make, colour and plate state.

    Filters on colours or states can then work on these few rows, instead of
    moving every unit by its colour.
    """
    traits = ["VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"]
    u = units.groupBy(*KEY, *traits).agg(F.count(F.lit(1)).alias("__u"))
    c = speeding_charges(charges).groupBy(*KEY).agg(F.count(F.lit(1)).alias("__c"))
    p = licensed_persons(persons).groupBy(*KEY).agg(F.count(F.lit(1)).alias("__p"))
    return c.join(p, KEY, "inner").join(u, KEY, "inner").groupBy(*traits).agg(
        F.sum(F.col("__u") * F.col("__c") * F.col("__p")).alias("rows"))


def among_top(counts: DataFrame, units: DataFrame, colors: int, states: int) -> DataFrame:
    """The ``counts`` of the top colours and plate states over all units."""
    top_colors = top_values(units, "VEH_COLOR_ID", colors, exclude=("NA",))
    top_states = top_values(units, "VEH_LIC_STATE_ID", states, exclude=("NA",))
    return (counts.join(top_colors, "VEH_COLOR_ID", "left_semi")
            .join(top_states, "VEH_LIC_STATE_ID", "left_semi"))


def speeding_make_top5(units: DataFrame, charges: DataFrame, persons: DataFrame, k: int = 5,
                       colors: int = 10, states: int = 25) -> DataFrame:
    """Makes with the most speeding charges against licensed persons, top ``k`` ranks.

    Only units among the top ``colors`` colours and top ``states`` plate
    states count. Joined rows are counted, so a unit with two speeding charges
    and two licensed persons counts four times; person number is not part of
    the key.
    """
    fanout = among_top(speeding_fanout(units, charges, persons), units, colors, states)
    counts = fanout.groupBy("VEH_MAKE_ID").agg(F.sum("rows").alias("VEH_MAKE_ID_COUNT"))
    return top_ranks(counts, "VEH_MAKE_ID_COUNT", k, "RANK")


SPEEDING_MAKE_TOP5_SQL = """
WITH a9 AS (SELECT VEH_COLOR_ID FROM (
              SELECT VEH_COLOR_ID, dense_rank() OVER (ORDER BY count(*) DESC) AS r
              FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1) WHERE r <= 10),
     a10 AS (SELECT VEH_LIC_STATE_ID FROM (
              SELECT VEH_LIC_STATE_ID, dense_rank() OVER (ORDER BY count(*) DESC) AS r
              FROM units WHERE VEH_LIC_STATE_ID <> 'NA' GROUP BY 1) WHERE r <= 25)
SELECT VEH_MAKE_ID, n AS VEH_MAKE_ID_COUNT, CAST(r AS INT) AS RANK
FROM (SELECT u.VEH_MAKE_ID, count(*) AS n, dense_rank() OVER (ORDER BY count(*) DESC) AS r
      FROM units u JOIN charges c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
                   JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
      WHERE c.CHARGE LIKE '%SPEED%' AND p.DRVR_LIC_CLS_ID <> 'UNLICENSED'
        AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM a9)
        AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM a10) GROUP BY 1)
WHERE r <= 5
"""


def speeding_stage_counts(units: DataFrame, charges: DataFrame, persons: DataFrame,
                          colors: int = 10, states: int = 25) -> DataFrame:
    """Row counts of the stages of ``speeding_make_top5`` as ``(stage, row_count)``."""
    def counted(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(stage).alias("stage"), "row_count")

    def summed(stage: str, counts: DataFrame) -> DataFrame:
        kept = among_top(counts, units, colors, states)
        return kept.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count")
                        ).select(F.lit(stage).alias("stage"), "row_count")

    unit_rows = units.groupBy("VEH_COLOR_ID", "VEH_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("rows"))
    return (counted("speeding_charges", speeding_charges(charges))
            .unionByName(counted("licensed_persons", licensed_persons(persons)))
            .unionByName(summed("color_state_units", unit_rows))
            .unionByName(summed("joined_rows", speeding_fanout(units, charges, persons))))


SPEEDING_STAGE_COUNTS_SQL = """
WITH a9 AS (SELECT VEH_COLOR_ID FROM (
              SELECT VEH_COLOR_ID, dense_rank() OVER (ORDER BY count(*) DESC) AS r
              FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1) WHERE r <= 10),
     a10 AS (SELECT VEH_LIC_STATE_ID FROM (
              SELECT VEH_LIC_STATE_ID, dense_rank() OVER (ORDER BY count(*) DESC) AS r
              FROM units WHERE VEH_LIC_STATE_ID <> 'NA' GROUP BY 1) WHERE r <= 25),
     c AS (SELECT * FROM charges WHERE CHARGE LIKE '%SPEED%'),
     p AS (SELECT * FROM persons WHERE DRVR_LIC_CLS_ID <> 'UNLICENSED'),
     u AS (SELECT * FROM units WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM a9)
                                 AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM a10))
SELECT 'speeding_charges' AS stage, count(*) AS row_count FROM c
UNION ALL SELECT 'licensed_persons', count(*) FROM p
UNION ALL SELECT 'color_state_units', count(*) FROM u
UNION ALL SELECT 'joined_rows', count(*)
  FROM u JOIN c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
         JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
"""


def person_extract(persons: DataFrame, gender: str = "MALE") -> DataFrame:
    """Every column of every person row of ``gender``; no test on deaths."""
    return persons.where(F.col("PRSN_GNDR_ID") == gender)


MALE_PERSON_EXTRACT_SQL = "SELECT * FROM persons WHERE PRSN_GNDR_ID = 'MALE'"
