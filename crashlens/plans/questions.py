"""Reports that answer the safety questions as they are worded.

The eight batch reports keep the definitions the original batch computed.
Two of them answer a narrower or different question than their wording, so
these variants answer the wording itself:

* postal codes of drivers in crashes where alcohol was a contributing factor
  of their motor vehicle (instead of persons with a positive test);
* crashes with an insured vehicle damaged above level 4 where no damaged
  property was observed (instead of a damage text containing ``4``);
* licence states by distinct crashes with a female person involved (instead
  of female person rows);
* speeding makes among the plate states with the most offences, that is
  charges (instead of the states with the most unit rows).

A fatality rate per weather and light condition completes the crash-level
analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import FATAL_SEVERITY, contains
from crashlens.operators.aggregates import count_rows
from crashlens.operators.joins import top_values
from crashlens.operators.ranking import leaders, top_ranks
from crashlens.operators.versions import latest_versions
from crashlens.plans.reports import (
    KEY, STATE_PLACEHOLDERS, color_state_units, licensed_persons, speeding_charges, speeding_fanout)
from crashlens.plans.trends import LATEST_CRASHES_SQL, drivers


def _alcohol_factor() -> F.Column:
    factors = [F.col("CONTRIB_FACTR_1_ID"), F.col("CONTRIB_FACTR_2_ID")]
    cond = None
    for f in factors:
        term = f.contains("ALCOHOL") | f.contains("DRINKING")
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def alcohol_factor_zip_top5(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Driver postal codes with the most crashes in which alcohol was a contributing
    factor of the driver's motor vehicle; top ``k`` dense ranks, ties kept.

    Crashes are counted once per postal code however many of its drivers or
    units qualify.
    """
    units_hit = (units.where((F.col("UNIT_DESC_ID") == "MOTOR VEHICLE") & _alcohol_factor()
                             & F.col("CRASH_ID").isNotNull())
                 .select(*KEY).distinct())
    zips = (drivers(persons).where(F.col("DRVR_ZIP").isNotNull())
            .select(*KEY, "DRVR_ZIP").join(units_hit, KEY, "left_semi")
            .select("DRVR_ZIP", "CRASH_ID").distinct())
    counts = zips.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("CRASH_COUNT"))
    return top_ranks(counts, "CRASH_COUNT", k, "RANK")


ALCOHOL_FACTOR_ZIP_TOP5_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units
           WHERE UNIT_DESC_ID = 'MOTOR VEHICLE' AND CRASH_ID IS NOT NULL
             AND (coalesce(CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR CONTRIB_FACTR_1_ID LIKE '%DRINKING%', false)
               OR coalesce(CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%' OR CONTRIB_FACTR_2_ID LIKE '%DRINKING%', false))),
     z AS (SELECT DISTINCT p.DRVR_ZIP, p.CRASH_ID FROM persons p JOIN u
             ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
           WHERE p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
             AND p.DRVR_ZIP IS NOT NULL)
SELECT * FROM (SELECT DRVR_ZIP, count(*) AS CRASH_COUNT,
                      CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INT) AS RANK
               FROM z GROUP BY 1)
WHERE RANK <= 5
"""


def damage_level(col: str) -> F.Column:
    """The number in a damage-scale label such as ``DAMAGED 4``; NULL for other labels."""
    return F.regexp_extract(F.col(col), r"^DAMAGED ([0-9]+)", 1).try_cast("int")


def insured_high_damage_crash_count(units: DataFrame, damages: DataFrame, above: int = 4
                                    ) -> DataFrame:
    """Distinct crashes with an insured unit damaged above level ``above`` and no damaged
    property observed: no property note of the crash names real damage (notes that
    say NONE, NO DAMAGE or just N/A in any case, NULL notes and crashes without notes
    all qualify)."""
    hit = (units.where(F.col("FIN_RESP_TYPE_ID").contains("INSURANCE") & F.col("CRASH_ID").isNotNull()
                       & ((damage_level("VEH_DMAG_SCL_1_ID") > above)
                          | (damage_level("VEH_DMAG_SCL_2_ID") > above)))
           .select("CRASH_ID").distinct())
    note = F.upper(F.trim("DAMAGED_PROPERTY"))
    real_damage = damages.where(note.isNotNull() & ~note.contains("NONE")
                                & ~note.contains("NO DAMAGE") & (note != "N/A"))
    return count_rows(hit.join(real_damage.select("CRASH_ID"), "CRASH_ID", "left_anti"),
                      "DISTINCT_CRASH_IDS_COUNT")


INSURED_HIGH_DAMAGE_CRASH_COUNT_SQL = """
SELECT count(DISTINCT CRASH_ID) AS DISTINCT_CRASH_IDS_COUNT FROM units u
WHERE CRASH_ID IS NOT NULL AND FIN_RESP_TYPE_ID LIKE '%INSURANCE%'
  AND (TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '^DAMAGED ([0-9]+)', 1) AS INT) > 4
       OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '^DAMAGED ([0-9]+)', 1) AS INT) > 4)
  AND NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID
                  AND d.DAMAGED_PROPERTY IS NOT NULL
                  AND upper(d.DAMAGED_PROPERTY) NOT LIKE '%NONE%'
                  AND upper(d.DAMAGED_PROPERTY) NOT LIKE '%NO DAMAGE%'
                  AND upper(trim(d.DAMAGED_PROPERTY)) <> 'N/A')
"""


def weather_light_fatality_rate(crashes: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and the fatal share per weather and light condition."""
    cur = latest_versions(crashes, cols=["WTHR_COND_ID", "LIGHT_COND_ID", "CRASH_SEV_ID"])
    out = cur.groupBy("WTHR_COND_ID", "LIGHT_COND_ID").agg(
        F.count(F.lit(1)).alias("crash_count"),
        F.sum(F.when(F.col("CRASH_SEV_ID") == FATAL_SEVERITY, 1).otherwise(0)).cast("bigint")
        .alias("fatal_count"))
    return out.withColumn("fatal_rate", F.col("fatal_count") / F.col("crash_count"))


WEATHER_LIGHT_FATALITY_RATE_SQL = f"""
SELECT WTHR_COND_ID, LIGHT_COND_ID, count(*) AS crash_count,
       CAST(sum(CASE WHEN CRASH_SEV_ID = 'K - FATAL INJURY' THEN 1 ELSE 0 END) AS BIGINT) AS fatal_count,
       sum(CASE WHEN CRASH_SEV_ID = 'K - FATAL INJURY' THEN 1 ELSE 0 END) / count(*) AS fatal_rate
FROM ({LATEST_CRASHES_SQL}) GROUP BY 1, 2
"""


def female_crash_state_leaders(persons: DataFrame) -> DataFrame:
    """Licence states with the most distinct crashes in which a female person was involved.

    A crash counts once per licence state of its female persons; placeholder
    and NULL states are left out, ties kept.
    """
    crashes = (persons.where((F.col("PRSN_GNDR_ID") == "FEMALE") & F.col("CRASH_ID").isNotNull()
                             & F.col("DRVR_LIC_STATE_ID").isNotNull()
                             & ~F.col("DRVR_LIC_STATE_ID").isin(list(STATE_PLACEHOLDERS)))
               .select("DRVR_LIC_STATE_ID", "CRASH_ID").distinct())
    counts = crashes.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("CRASH_COUNT"))
    return leaders(counts, "CRASH_COUNT", "RANK")


FEMALE_CRASH_STATE_LEADERS_SQL = """
SELECT DRVR_LIC_STATE_ID, n AS CRASH_COUNT, CAST(r AS INT) AS RANK
FROM (SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS n,
             dense_rank() OVER (ORDER BY count(DISTINCT CRASH_ID) DESC) AS r
      FROM persons
      WHERE PRSN_GNDR_ID = 'FEMALE' AND CRASH_ID IS NOT NULL
        AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other')
      GROUP BY 1)
WHERE r = 1
"""


def offence_state_speeding_makes(units: DataFrame, charges: DataFrame, persons: DataFrame,
                                 k: int = 5, colors: int = 10, states: int = 25) -> DataFrame:
    """Makes with the most speeding charges on licensed persons, among the top colours and
    the plate states with the most offences.

    A state's offences are the charges filed against units with that plate
    (every charge, joined on the unit key); the rest is the speeding report.
    Joined rows are counted, as there.
    """
    per_key = charges.where(F.col("CRASH_ID").isNotNull()).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("__charges"))
    unit_states = units.where(F.col("VEH_LIC_STATE_ID").isNotNull()
                              & (F.col("VEH_LIC_STATE_ID") != "NA")).groupBy(
        *KEY, "VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("__units"))
    offences = (unit_states.join(per_key, KEY).groupBy("VEH_LIC_STATE_ID")
                .agg(F.sum(F.col("__units") * F.col("__charges")).alias("__offences")))
    top_states = top_ranks(offences, "__offences", states, "__r").select("VEH_LIC_STATE_ID")
    top_colors = top_values(units, "VEH_COLOR_ID", colors, exclude=("NA",))
    counts = (speeding_fanout(units, charges, persons)
              .join(top_colors, "VEH_COLOR_ID", "left_semi")
              .join(top_states, "VEH_LIC_STATE_ID", "left_semi")
              .groupBy("VEH_MAKE_ID").agg(F.sum("rows").alias("VEH_MAKE_ID_COUNT")))
    return top_ranks(counts, "VEH_MAKE_ID_COUNT", k, "RANK")


OFFENCE_STATE_SPEEDING_MAKES_SQL = """
WITH colors AS (SELECT VEH_COLOR_ID FROM (
                  SELECT VEH_COLOR_ID, dense_rank() OVER (ORDER BY count(*) DESC) AS r
                  FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1) WHERE r <= 10),
     states AS (SELECT VEH_LIC_STATE_ID FROM (
                  SELECT u.VEH_LIC_STATE_ID, dense_rank() OVER (ORDER BY count(*) DESC) AS r
                  FROM units u JOIN charges c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
                  WHERE u.VEH_LIC_STATE_ID <> 'NA' GROUP BY 1) WHERE r <= 25)
SELECT VEH_MAKE_ID, n AS VEH_MAKE_ID_COUNT, CAST(r AS INT) AS RANK
FROM (SELECT u.VEH_MAKE_ID, count(*) AS n, dense_rank() OVER (ORDER BY count(*) DESC) AS r
      FROM units u JOIN charges c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
                   JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
      WHERE c.CHARGE LIKE '%SPEED%' AND p.DRVR_LIC_CLS_ID <> 'UNLICENSED'
        AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colors)
        AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states) GROUP BY 1)
WHERE r <= 5
"""


def charged_motorcycle_units(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Motorcycles booked for a crash: units with a charge against any person in them.

    Each unit counts once, whatever its number of rows and charges. One row, 0 if none.
    """
    motorcycles = units.where(contains("VEH_BODY_STYL_ID", "MOTORCYCLE")).select(*KEY).distinct()
    return count_rows(motorcycles.join(charges.select(*KEY), KEY, "left_semi"),
                      "TWO_WHEELERS_BOOKED_COUNT")


CHARGED_MOTORCYCLE_UNITS_SQL = """
SELECT count(*) AS TWO_WHEELERS_BOOKED_COUNT
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%') u
WHERE EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR)
"""


def charged_driver_speeding_makes(units: DataFrame, charges: DataFrame, persons: DataFrame,
                                  k: int = 5, colors: int = 10, states: int = 25) -> DataFrame:
    """Makes with the most licensed drivers who are themselves charged with speeding.

    Unlike the speeding report, a charge counts only for the person it was
    filed against, and every driver counts once. Units are those of the top
    colours and plate states over all units.
    """
    person = [*KEY, "PRSN_NBR"]
    charged = (licensed_persons(drivers(persons)).select(*person).distinct()
               .join(speeding_charges(charges).select(*person), person, "left_semi")
               .groupBy(*KEY).agg(F.count(F.lit(1)).alias("drivers")))
    makes = color_state_units(units, colors, states).select(*KEY, "VEH_MAKE_ID").distinct()
    counts = makes.join(charged, KEY).groupBy("VEH_MAKE_ID").agg(
        F.sum("drivers").alias("VEH_MAKE_ID_COUNT"))
    return top_ranks(counts, "VEH_MAKE_ID_COUNT", k, "RANK")


CHARGED_DRIVER_SPEEDING_MAKES_SQL = """
WITH colors AS (SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1
                QUALIFY dense_rank() OVER (ORDER BY count(*) DESC) <= 10),
     states AS (SELECT VEH_LIC_STATE_ID FROM units WHERE VEH_LIC_STATE_ID <> 'NA' GROUP BY 1
                QUALIFY dense_rank() OVER (ORDER BY count(*) DESC) <= 25),
     d AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons SEMI JOIN (
             SELECT CRASH_ID, UNIT_NBR, PRSN_NBR FROM charges WHERE CHARGE LIKE '%SPEED%')
             USING (CRASH_ID, UNIT_NBR, PRSN_NBR)
           WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
             AND DRVR_LIC_CLS_ID <> 'UNLICENSED'),
     u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units
           SEMI JOIN colors USING (VEH_COLOR_ID) SEMI JOIN states USING (VEH_LIC_STATE_ID))
SELECT VEH_MAKE_ID, count(*) AS VEH_MAKE_ID_COUNT,
       CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INT) AS RANK
FROM u JOIN d USING (CRASH_ID, UNIT_NBR) GROUP BY 1 QUALIFY RANK <= 5
"""


def night_crash_share_by_age(persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """Per ten-year age band of drivers, the share of their crashes that happen in darkness.

    A crash counts once in every band it has drivers of. Drivers under ten and
    those of unknown age are left out.
    """
    light = latest_versions(crashes, cols=["LIGHT_COND_ID"])
    bands = (drivers(persons).where("PRSN_AGE >= 10")
             .select("CRASH_ID", (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int").alias("age_band"))
             .distinct())
    dark = F.count_if(F.col("LIGHT_COND_ID").startswith("DARK"))
    return (bands.join(light, "CRASH_ID").groupBy("age_band")
            .agg(F.count(F.lit(1)).alias("crash_count"), dark.alias("dark_crash_count"))
            .withColumn("dark_share", F.col("dark_crash_count") / F.col("crash_count")))


NIGHT_CRASH_SHARE_BY_AGE_SQL = f"""
WITH cur AS ({LATEST_CRASHES_SQL})
SELECT age_band, count(*) AS crash_count,
       count(*) FILTER (LIGHT_COND_ID LIKE 'DARK%') AS dark_crash_count,
       count(*) FILTER (LIGHT_COND_ID LIKE 'DARK%') / count(*) AS dark_share
FROM (SELECT DISTINCT CRASH_ID, CAST(PRSN_AGE // 10 * 10 AS INT) AS age_band FROM persons
      WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE') AND PRSN_AGE >= 10)
     JOIN cur USING (CRASH_ID) GROUP BY 1
"""
