"""Tables made for others: one row per crash for analysts, persons for the public."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from crashlens.operators.joins import join_null_safe
from crashlens.operators.versions import latest_versions

#: What could single a person out, and must be shared by a large enough group.
TRAITS = ("RPT_CNTY_ID", "age_band", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "PRSN_TYPE_ID")
INJURED = ("POSSIBLE INJURY", "SUSPECTED MINOR INJURY", "SUSPECTED SERIOUS INJURY")


def person_traits(persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """Every distinct person row reduced to the published columns, with ``group_size``.

    ``group_size`` is how many persons share the traits, NULL being equal to NULL.
    """
    counties = latest_versions(crashes, cols=["RPT_CNTY_ID"]).select("CRASH_ID", "RPT_CNTY_ID")
    age_band = (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int").alias("age_band")
    rows = persons.distinct().join(counties, "CRASH_ID", "left").select(
        "RPT_CNTY_ID", age_band, "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "PRSN_TYPE_ID",
        "PRSN_INJRY_SEV_ID", "PRSN_ALC_RSLT_ID")
    sizes = rows.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("group_size"))
    return join_null_safe(rows, sizes, TRAITS)


def publish_persons(persons: DataFrame, crashes: DataFrame, folder: str,
                    smallest_group: int = 10) -> int:
    """Writes person rows fit for open publication to ``folder``; returns how many are withheld.

    No identifiers and no exact ages are left, and nobody is published who
    shares county, age band, gender, ethnicity and person type with fewer than
    ``smallest_group`` persons, themselves included.
    """
    seen, small = Observation(), F.col("group_size") < smallest_group
    rows = person_traits(persons, crashes).observe(seen, F.count_if(small).alias("withheld"))
    rows.where(~small).drop("group_size").write.parquet(folder)
    return seen.get["withheld"]


PERSON_PUBLIC_RELEASE_SQL = """
WITH cur AS (SELECT CRASH_ID, RPT_CNTY_ID FROM crashes QUALIFY row_number() OVER (
               PARTITION BY CRASH_ID ORDER BY RPT_SEQ_NBR DESC) = 1),
     p AS (SELECT RPT_CNTY_ID, CAST(floor(PRSN_AGE / 10) * 10 AS INT) AS age_band, PRSN_GNDR_ID,
                  PRSN_ETHNICITY_ID, PRSN_TYPE_ID, PRSN_INJRY_SEV_ID, PRSN_ALC_RSLT_ID
           FROM (SELECT DISTINCT * FROM persons) LEFT JOIN cur USING (CRASH_ID))
SELECT * FROM p QUALIFY count(*) OVER (PARTITION BY RPT_CNTY_ID, age_band, PRSN_GNDR_ID,
                                       PRSN_ETHNICITY_ID, PRSN_TYPE_ID) >= 10
"""


def crash_summary_table(crashes: DataFrame, units: DataFrame, persons: DataFrame,
                        charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash that any of the five tables names, with counts from all of them.

    Every table is reduced to one row per crash by itself, and these are
    stacked and added up; so no table multiplies the rows of another, and
    repeated rows change nothing. Place, time and severity are those of the latest version.
    """
    severity = F.when(F.col("PRSN_INJRY_SEV_ID") == "KILLED", 2).when(
        F.col("PRSN_INJRY_SEV_ID").isin(*INJURED), 1).otherwise(0)
    people = persons.groupBy("CRASH_ID", "UNIT_NBR", "PRSN_NBR").agg(F.max(severity).alias("worst"))
    latest = latest_versions(crashes, cols=["CRASH_DATE", "RPT_CNTY_ID", "CRASH_SEV_ID"])

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias(name))

    parts = [
        latest.select("CRASH_ID", F.struct("CRASH_DATE", "RPT_CNTY_ID", "CRASH_SEV_ID").alias("v")),
        counted(units.select("CRASH_ID", "UNIT_NBR").distinct(), "unit_count"),
        people.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("person_count"),
                                       F.count_if(F.col("worst") == 2).alias("killed_count"),
                                       F.count_if(F.col("worst") == 1).alias("injured_count")),
        counted(charges.distinct(), "charge_count"),
        damages.groupBy("CRASH_ID").agg(F.count_distinct("DAMAGED_PROPERTY")
                                        .alias("damage_note_count"))]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    counts = [c for c in stacked.columns if c.endswith("_count")]
    return (stacked.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID")
            .agg(F.max("v").alias("v"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
            .select("CRASH_ID", "v.*", *counts))


CRASH_SUMMARY_TABLE_SQL = """
WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (
               PARTITION BY CRASH_ID ORDER BY RPT_SEQ_NBR DESC) = 1),
     ids AS (SELECT CRASH_ID FROM crashes UNION SELECT CRASH_ID FROM units
             UNION SELECT CRASH_ID FROM persons UNION SELECT CRASH_ID FROM charges
             UNION SELECT CRASH_ID FROM damages),
     u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS n FROM units GROUP BY 1),
     p AS (SELECT CRASH_ID, count(*) AS n, count(*) FILTER (w = 2) AS k, count(*) FILTER (w = 1) AS i
           FROM (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, max(CASE
                   WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 2
                   WHEN PRSN_INJRY_SEV_ID IN ('POSSIBLE INJURY', 'SUSPECTED MINOR INJURY',
                                              'SUSPECTED SERIOUS INJURY') THEN 1 ELSE 0 END) AS w
                 FROM persons GROUP BY 1, 2, 3) GROUP BY 1),
     c AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM charges) GROUP BY 1),
     d AS (SELECT CRASH_ID, count(DISTINCT DAMAGED_PROPERTY) AS n FROM damages GROUP BY 1)
SELECT ids.CRASH_ID, CRASH_DATE, RPT_CNTY_ID, CRASH_SEV_ID, coalesce(u.n, 0) AS unit_count,
       coalesce(p.n, 0) AS person_count, coalesce(k, 0) AS killed_count,
       coalesce(i, 0) AS injured_count, coalesce(c.n, 0) AS charge_count,
       coalesce(d.n, 0) AS damage_note_count
FROM ids LEFT JOIN cur USING (CRASH_ID) LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID)
     LEFT JOIN c USING (CRASH_ID) LEFT JOIN d USING (CRASH_ID) WHERE ids.CRASH_ID IS NOT NULL
"""
