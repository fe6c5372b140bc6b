"""The report batch: compute the eight safety reports and write each as one CSV file.

A batch run opens the input tables by name, writes every report to its own
folder as exactly one part file with a header (rows sorted by rank, then
key), and returns the number of data rows read back from each written file.
Each report is computed into a staging folder first and only then copied
over its folder with Spark's overwrite, so a failure while computing leaves
the folder as it was. Restarting with ``only`` recomputes just the named
reports and leaves the other folders untouched; names are checked before
anything is written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans import reports
from crashlens.sources.csv import csv_row_count, write_report

# Report name -> (builder over the tables, file order: rank column(s), then key).
REPORTS: dict[str, tuple[Callable[[Mapping[str, DataFrame]], DataFrame], tuple[str, ...]]] = {
    "analysis1": (lambda t: reports.male_fatal_crash_count(t["persons"]), ()),
    "analysis2": (lambda t: reports.motorcycle_unit_count(t["units"]), ()),
    "analysis3": (lambda t: reports.female_license_state_leaders(t["persons"]),
                  ("FEMALES_INVOLVED_HIGHEST_STATE", "DRVR_LIC_STATE_ID")),
    "analysis4": (lambda t: reports.make_casualty_rank_band(t["units"]),
                  ("TOTAL_INJRY_DEATH_CNT_RANK", "VEH_MAKE_ID")),
    "analysis5": (lambda t: reports.body_style_top_ethnicity(t["units"], t["persons"]),
                  ("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")),
    "analysis6": (lambda t: reports.alcohol_zip_top5(t["persons"]), ("RANK", "DRVR_ZIP")),
    "analysis7": (lambda t: reports.insured_damage_crash_count(t["units"], t["damages"]), ()),
    "analysis8": (lambda t: reports.speeding_make_top5(t["units"], t["charges"], t["persons"]),
                  ("RANK", "VEH_MAKE_ID")),
}


def check_names(names: Sequence[str], destinations: Mapping[str, str]) -> list[str]:
    """Validates report names against the known reports and the destination map."""
    unknown = [n for n in names if n not in REPORTS]
    if unknown:
        raise ValueError(f"unknown report names: {unknown}")
    missing = [n for n in names if n not in destinations]
    if missing:
        raise ValueError(f"no destination folder for: {missing}")
    return list(names)


def written_row_counts(spark, destinations: Mapping[str, str], names: Sequence[str]) -> DataFrame:
    """One ``(report, row_count)`` row per name, counted from the written files."""
    parts = [csv_row_count(spark, destinations[n]).select(F.lit(n).alias("report"), "row_count")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_reports(tables: Mapping[str, DataFrame], destinations: Mapping[str, str],
                only: Sequence[str] | None = None, parallel: int = 4) -> DataFrame:
    """Writes the named reports (all eight by default) and returns their written row counts.

    Names are checked before anything is written. Up to ``parallel`` reports
    are written at the same time, so their Spark jobs share the cluster
    instead of queueing; each folder is still replaced whole.
    """
    names = check_names(list(only) if only is not None else list(REPORTS), destinations)
    if not names:
        raise ValueError("no reports to run")
    built = {name: REPORTS[name][0](tables) for name in names}

    def write(name: str) -> None:
        order = [F.col(c).asc_nulls_last() for c in REPORTS[name][1]]
        write_report(built[name], destinations[name], order)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(write, name) for name in names]:
            future.result()
    spark = next(iter(built.values())).sparkSession
    return written_row_counts(spark, destinations, names)


REPORT_SQL = {
    "analysis1": reports.MALE_FATAL_CRASH_COUNT_SQL,
    "analysis2": reports.MOTORCYCLE_UNIT_COUNT_SQL,
    "analysis3": reports.FEMALE_LICENSE_STATE_LEADERS_SQL,
    "analysis4": reports.MAKE_CASUALTY_RANK_BAND_SQL,
    "analysis5": reports.BODY_STYLE_TOP_ETHNICITY_SQL,
    "analysis6": reports.ALCOHOL_ZIP_TOP5_SQL,
    "analysis7": reports.INSURED_DAMAGE_CRASH_COUNT_SQL,
    "analysis8": reports.SPEEDING_MAKE_TOP5_SQL,
}


def report_row_counts_sql(names: Sequence[str]) -> str:
    """SQL giving ``(report, row_count)`` for the named reports."""
    return " UNION ALL ".join(
        f"SELECT '{n}' AS report, count(*) AS row_count FROM ({REPORT_SQL[n]})" for n in names)


REPORT_BATCH_RUN_SQL = report_row_counts_sql(list(REPORTS))
