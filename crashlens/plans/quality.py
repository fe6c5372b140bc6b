"""Data-quality audits and quarantines for the raw crash-record tables.

Each audit returns a summary DataFrame; the quarantine helpers return the
rows to set aside and the rows to keep, so a job can write both. Full-row
comparisons (NULL equal to NULL) are grouped aggregations, which combine
repeats map-side before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import vin_is_well_formed
from crashlens.plans.reports import KEY


def row_multiplicity(df: DataFrame, name: str = "__copies") -> DataFrame:
    """Distinct rows of ``df`` with how many times each occurs (NULL equals NULL)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def duplicate_row_audit(tables: Mapping[str, DataFrame], names: Sequence[str],
                        keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Per table: rows and distinct rows; their difference is the surplus repeats.

    ``keys`` names the columns of a table that tell its rows apart, so that
    long texts beside them are not compared; other tables compare whole rows.
    """
    parts = []
    for name in names:
        columns = (keys or {}).get(name, tables[name].columns)
        m = row_multiplicity(tables[name].select(*columns))
        parts.append(m.agg(F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("row_count"),
                           F.count(F.lit(1)).alias("distinct_row_count"))
                     .select(F.lit(name.lower()).alias("table_name"), "row_count",
                             "distinct_row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_ROW_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_row_count"
    for t in ("crashes", "units", "persons", "charges", "damages", "endorsements", "restrictions"))


def unit_key_validation(units: DataFrame) -> DataFrame:
    """Unit keys with more than one row, and how many of those rows differ."""
    m = row_multiplicity(units)
    per_key = m.groupBy(*KEY).agg(F.sum("__copies").cast("bigint").alias("row_count"),
                                  F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("row_count") > 1)


UNIT_KEY_VALIDATION_SQL = """
SELECT CRASH_ID, UNIT_NBR, CAST(sum(c) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM units GROUP BY ALL) GROUP BY CRASH_ID, UNIT_NBR
HAVING sum(c) > 1
"""


def split_unit_keys(units: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Splits units into clean rows (one per key), the rows of conflicting keys, and
    the audit of keys with more than one row.

    A key whose rows are verbatim repeats passes on as one row; every row of a
    key with two or more different rows goes to quarantine unchanged (with its
    repeats). The distinct rows and per-key counts are persisted, so the three
    outputs share one full-row aggregation of the table.
    """
    m = row_multiplicity(units).persist(StorageLevel.MEMORY_AND_DISK)
    per_key = (m.groupBy(*KEY).agg(F.sum("__copies").cast("bigint").alias("row_count"),
                                   F.count(F.lit(1)).alias("distinct_rows"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    conflicts = per_key.where(F.col("distinct_rows") > 1).select(*KEY)
    clean = m.join(conflicts, KEY, "left_anti").drop("__copies")
    quarantine = (m.join(conflicts, KEY, "left_semi")
                  .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
                  .drop("__copies", "__copy"))
    return clean, quarantine, per_key.where(F.col("row_count") > 1)


ORPHAN_SOURCES = ("persons", "charges", "endorsements", "restrictions")


def split_orphans(units: DataFrame, child: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``child`` with a matching units row, and the orphans (NULL keys included)."""
    keys = units.select(*KEY).where(F.col("CRASH_ID").isNotNull()).distinct()
    return child.join(keys, KEY, "left_semi"), child.join(keys, KEY, "left_anti")


def tag_orphans(units: DataFrame, child: DataFrame, flag: str = "orphan") -> DataFrame:
    """``child`` with a boolean ``flag`` column: true when no units row has its key.

    One left join against the distinct unit keys tags every row, so clean and
    orphan rows can be written in a single pass (partitioned by the flag).
    """
    keys = (units.select(*KEY).where(F.col("CRASH_ID").isNotNull()).distinct()
            .withColumn("__matched", F.lit(True)))
    tagged = child.join(keys, KEY, "left")
    return tagged.select(*child.columns, F.col("__matched").isNull().alias(flag))


def orphan_summary(orphans: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (source table, unit key) with its number of orphan rows."""
    parts = [df.groupBy(*KEY).agg(F.count(F.lit(1)).alias("orphan_rows"))
             .select(F.lit(name.lower()).alias("source_table"), *KEY, "orphan_rows")
             for name, df in orphans.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_row_quarantine(tables: Mapping[str, DataFrame],
                          sources: Sequence[str] = ORPHAN_SOURCES) -> DataFrame:
    """Summary of child rows that point at no unit, per source table and key."""
    units = tables["units"]
    return orphan_summary({s: split_orphans(units, tables[s])[1] for s in sources})


ORPHAN_ROW_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, CRASH_ID, UNIT_NBR, count(*) AS orphan_rows FROM {t} c "
    f"WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = c.CRASH_ID "
    f"AND u.UNIT_NBR = c.UNIT_NBR) GROUP BY CRASH_ID, UNIT_NBR"
    for t in ORPHAN_SOURCES)


def coded_fields(codebook: DataFrame, table: DataFrame) -> list[str]:
    """The data dictionary's coded fields that are columns of ``table``.

    The dictionary lists column names, so this plan-time lookup is bounded by
    the width of the table, not by its size.
    """
    names = {r[0] for r in codebook.select("FIELD_NAME").distinct().collect()}
    return [c for c in table.columns if c in names]


def invalid_code_rows(df: DataFrame, codebook: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Rows of ``df`` holding a value the dictionary does not list, flagged for review.

    ``invalid_fields`` names the offending fields of each row. Each field is
    checked by a left join with that field's codes; the dictionary is small,
    so adaptive execution broadcasts it and the checked table is not shuffled.
    """
    out = df
    flags = []
    for i, f in enumerate(fields):
        codes = (codebook.where(F.col("FIELD_NAME") == f)
                 .select(F.col("CODE_ID").alias(f"__code{i}")).distinct()
                 .withColumn(f"__ok{i}", F.lit(True)))
        out = out.join(codes, F.col(f).cast("string") == F.col(f"__code{i}"), "left")
        flags.append(F.when(F.col(f).isNotNull() & F.col(f"__ok{i}").isNull(), F.lit(f)))
        out = out.drop(f"__code{i}")
    out = out.withColumn("invalid_fields", F.array_compact(F.array(*flags).cast("array<string>")))
    out = out.drop(*[f"__ok{i}" for i in range(len(fields))])
    return out.where(F.size("invalid_fields") > 0)


def invalid_code_counts(flagged: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unlisted values per field with row counts, from the rows of ``invalid_code_rows``."""
    pairs = F.array(*[F.when(F.array_contains("invalid_fields", f),
                             F.struct(F.lit(f), F.col(f).cast("string"))) for f in fields])
    kind = "array<struct<field_name:string,code_value:string>>"
    return (flagged.select(F.inline(F.array_compact(pairs.cast(kind))))
            .groupBy("field_name", "code_value").agg(F.count(F.lit(1)).alias("row_count")))


_CODED_CANDIDATES = {
    "units": ("VEH_LIC_STATE_ID", "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID",
              "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"),
    "persons": ("PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AGE", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID",
                "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "PRSN_BAC_TEST_RSLT", "DRVR_LIC_STATE_ID",
                "DRVR_LIC_CLS_ID", "DRVR_ZIP"),
}

CODE_VALUE_VALIDATION_SQL = """
WITH v AS ({values})
SELECT field_name, code_value, count(*) AS row_count FROM v
WHERE code_value IS NOT NULL AND field_name IN (SELECT FIELD_NAME FROM codebook)
  AND NOT EXISTS (SELECT 1 FROM codebook k WHERE k.FIELD_NAME = v.field_name AND k.CODE_ID = v.code_value)
GROUP BY 1, 2
""".format(values=" UNION ALL ".join(
    f"SELECT '{c}' AS field_name, CAST({c} AS VARCHAR) AS code_value FROM {t}"
    for t, cols in _CODED_CANDIDATES.items() for c in cols))


def death_count_reconciliation(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes whose unit-level and person-level death counts disagree."""
    u = (units.where(F.col("CRASH_ID").isNotNull()).groupBy(*KEY).agg(F.max("DEATH_CNT").alias("__d"))
         .groupBy("CRASH_ID").agg(F.coalesce(F.sum("__d"), F.lit(0)).cast("bigint").alias("unit_deaths")))
    p = (persons.where(F.col("CRASH_ID").isNotNull()).groupBy(*KEY, "PRSN_NBR")
         .agg(F.max("DEATH_CNT").alias("__d")).groupBy("CRASH_ID")
         .agg(F.coalesce(F.sum("__d"), F.lit(0)).cast("bigint").alias("person_deaths")))
    joined = u.join(p, "CRASH_ID", "full_outer").select(
        "CRASH_ID", F.coalesce("unit_deaths", F.lit(0)).cast("bigint").alias("unit_deaths"),
        F.coalesce("person_deaths", F.lit(0)).cast("bigint").alias("person_deaths"))
    return joined.where(F.col("unit_deaths") != F.col("person_deaths"))


DEATH_COUNT_RECONCILIATION_SQL = """
WITH u AS (SELECT CRASH_ID, coalesce(sum(d), 0) AS unit_deaths FROM (
             SELECT CRASH_ID, UNIT_NBR, max(DEATH_CNT) AS d FROM units WHERE CRASH_ID IS NOT NULL
             GROUP BY 1, 2) GROUP BY 1),
     p AS (SELECT CRASH_ID, coalesce(sum(d), 0) AS person_deaths FROM (
             SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, max(DEATH_CNT) AS d FROM persons
             WHERE CRASH_ID IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1)
SELECT coalesce(u.CRASH_ID, p.CRASH_ID) AS CRASH_ID,
       CAST(coalesce(u.unit_deaths, 0) AS BIGINT) AS unit_deaths,
       CAST(coalesce(p.person_deaths, 0) AS BIGINT) AS person_deaths
FROM u FULL OUTER JOIN p ON u.CRASH_ID = p.CRASH_ID
WHERE coalesce(u.unit_deaths, 0) <> coalesce(p.person_deaths, 0)
"""


def citation_reuse_audit(charges: DataFrame) -> DataFrame:
    """Citation numbers on charges of two or more persons, with their row counts."""
    per_person = (charges.where(F.col("CITATION_NBR").isNotNull())
                  .groupBy("CITATION_NBR", "CRASH_ID", "UNIT_NBR", "PRSN_NBR")
                  .agg(F.count(F.lit(1)).alias("__r")))
    out = per_person.groupBy("CITATION_NBR").agg(
        F.count(F.lit(1)).alias("person_count"), F.sum("__r").cast("bigint").alias("row_count"))
    return out.where(F.col("person_count") >= 2)


CITATION_REUSE_AUDIT_SQL = """
SELECT CITATION_NBR, count(*) AS person_count, CAST(sum(r) AS BIGINT) AS row_count
FROM (SELECT CITATION_NBR, CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS r FROM charges
      WHERE CITATION_NBR IS NOT NULL GROUP BY 1, 2, 3, 4)
GROUP BY 1 HAVING count(*) >= 2
"""


def vin_check_quarantine(units: DataFrame) -> DataFrame:
    """Motor-vehicle unit rows whose VIN is missing or malformed."""
    bad = F.col("VIN").isNull() | ~vin_is_well_formed("VIN")
    return units.where((F.col("UNIT_DESC_ID") == "MOTOR VEHICLE") & bad)


VIN_CHECK_QUARANTINE_SQL = """
SELECT * FROM units WHERE UNIT_DESC_ID = 'MOTOR VEHICLE'
  AND (VIN IS NULL OR NOT regexp_full_match(VIN, '[A-HJ-NPR-Z0-9]{17}'))
"""
