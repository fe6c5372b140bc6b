"""What changed in the safety reports between two editions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.batch import REPORT_SQL, REPORTS

#: The columns that the reports read.
REPORT_COLUMNS = {
    "units": ("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID",
              "VEH_LIC_STATE_ID", "TOT_INJRY_CNT", "DEATH_CNT", "FIN_RESP_TYPE_ID",
              "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"),
    "persons": ("CRASH_ID", "UNIT_NBR", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "PRSN_ALC_RSLT_ID",
                "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP", "DEATH_CNT"),
    "charges": ("CRASH_ID", "UNIT_NBR", "CHARGE"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
}

#: Report -> its columns for item, detail, count and rank; None where it has none.
ANSWERS = {
    "analysis1": (None, None, "MALE_KILLED_COUNT", None),
    "analysis2": (None, None, "TWO_WHEELERS_BOOKED_COUNT", None),
    "analysis3": ("DRVR_LIC_STATE_ID", None, "FEMALES_ACCIDENT_COUNT",
                  "FEMALES_INVOLVED_HIGHEST_STATE"),
    "analysis4": ("VEH_MAKE_ID", None, "TOTAL_INJRY_DEATH_CNT", "TOTAL_INJRY_DEATH_CNT_RANK"),
    "analysis5": ("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "TOTAL_CNT", None),
    "analysis6": ("DRVR_ZIP", None, "TOTAL_CRASH_COUNT", "RANK"),
    "analysis7": (None, None, "DISTINCT_CRASH_IDS_COUNT", None),
    "analysis8": ("VEH_MAKE_ID", None, "VEH_MAKE_ID_COUNT", "RANK"),
}


def records_as_of(tables: Mapping[str, DataFrame], crashes: DataFrame, cutoff: str
                  ) -> dict[str, DataFrame]:
    """The report tables with only the records of crashes first reported by ``cutoff``."""
    known = crashes.where(F.col("RPT_RECEIVED_TS") <= F.lit(cutoff).cast("timestamp_ntz"))
    return {name: tables[name].select(*cols).join(known.select("CRASH_ID"), "CRASH_ID", "left_semi")
            for name, cols in REPORT_COLUMNS.items()}


def report_answers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every row of the eight reports as ``(report, item, detail, count, rank)``."""
    kinds, answers = ("string", "string", "bigint", "int"), None
    for report, cols in ANSWERS.items():
        values = [(F.col(c) if c else F.lit(None)).cast(kind).alias(name) for c, kind, name in
                  zip(cols, kinds, ("item", "detail", "count", "rank"))]
        rows = REPORTS[report][0](tables).select(F.lit(report).alias("report"), *values)
        answers = rows if answers is None else answers.unionByName(rows)
    return answers


def report_edition_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """The answers that differ between the reports on ``old`` and on ``new`` tables.

    An answer that only one edition gives has NULL in the other's columns.
    """
    both = report_answers(old).withColumn("edition", F.lit("old")).unionByName(
        report_answers(new).withColumn("edition", F.lit("new")))

    def of(edition: str, value: str):
        return F.max(F.when(F.col("edition") == edition, F.col(value))).alias(f"{edition}_{value}")

    changed = ((F.col("editions") == 1) | ~F.col("old_count").eqNullSafe(F.col("new_count"))
               | ~F.col("old_rank").eqNullSafe(F.col("new_rank")))
    return (both.groupBy("report", "item", "detail")
            .agg(of("old", "count"), of("new", "count"), of("old", "rank"), of("new", "rank"),
                 F.count(F.lit(1)).alias("editions"))
            .where(changed).drop("editions"))


def _answers_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{report}' AS report, " + ", ".join(
            f"CAST({c or 'NULL'} AS {kind}) AS {name}" for c, kind, name in
            zip(cols, ("VARCHAR", "VARCHAR", "BIGINT", "INT"), ("item", "detail", "n", "r")))
        + f" FROM ({REPORT_SQL[report]})" for report, cols in ANSWERS.items())


_OLD_TABLES = ", ".join(f"{t} AS (SELECT * FROM all_{t} WHERE CRASH_ID IN (SELECT CRASH_ID FROM known))"
                        for t in REPORT_COLUMNS)

REPORT_EDITION_CHANGES_SQL = f"""
WITH {', '.join(f'all_{t} AS (SELECT * FROM {t})' for t in REPORT_COLUMNS)},
     known AS (SELECT CRASH_ID FROM crashes WHERE RPT_RECEIVED_TS <= TIMESTAMP '2023-07-01'),
     o AS (SELECT *, 1 AS here FROM (WITH {_OLD_TABLES} {_answers_sql()})),
     n AS (SELECT *, 1 AS here FROM ({_answers_sql()}))
SELECT coalesce(o.report, n.report) AS report, coalesce(o.item, n.item) AS item,
       coalesce(o.detail, n.detail) AS detail, o.n AS old_count, n.n AS new_count,
       o.r AS old_rank, n.r AS new_rank
FROM o FULL JOIN n ON o.report = n.report AND coalesce('=' || o.item, '') = coalesce('=' || n.item, '')
                      AND coalesce('=' || o.detail, '') = coalesce('=' || n.detail, '')
WHERE o.here IS DISTINCT FROM n.here OR o.n IS DISTINCT FROM n.n OR o.r IS DISTINCT FROM n.r
"""
