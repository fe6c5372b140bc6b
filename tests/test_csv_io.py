"""CSV scans, report files, extracts and the ingest of raw exports."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.plans import reports
from crashlens.schema import TABLE_TYPES
from crashlens.sources.csv import export_table, scan_csv, write_report
from crashlens.sources.tables import CrashTables, load_tables, table_row_counts
from tests.conftest import bag


def scratch() -> str:
    return tempfile.mkdtemp(prefix="crashlens-csv-")


def write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def data_files(folder: str) -> list[str]:
    return sorted(p for p in glob.glob(f"{folder}/part-*") if not p.endswith(".crc"))


def test_inferred_scan_loses_leading_zero(spark):
    # A made-up one-row export with a leading-zero postal code.
    path = write_text(f"{scratch()}/p.csv", "CRASH_ID,DRVR_ZIP\n1,07030\n")
    assert scan_csv(spark, path).collect()[0]["DRVR_ZIP"] == 7030
    assert scan_csv(spark, path, types=TABLE_TYPES["persons"]).collect()[0]["DRVR_ZIP"] == "07030"


def test_write_report_one_file_header_order_and_replace(spark, sf001):
    t = CrashTables.from_folder(spark, sf001)
    folder = f"{scratch()}/a5"
    result = reports.body_style_top_ethnicity(t.units, t.persons)
    write_report(result, folder, ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"])
    files = data_files(folder)
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "VEH_BODY_STYL_ID,PRSN_ETHNICITY_ID,TOTAL_CNT"
    assert any(line.startswith('"PASSENGER CAR, 4-DOOR"') for line in lines)
    back = scan_csv(spark, folder, types={"TOTAL_CNT": TABLE_TYPES["units"]["CRASH_ID"]})
    assert bag(back.collect()) == bag(result.collect())
    keys = [(r[0] or "", r[1]) for r in back.collect()]
    assert keys == sorted(keys) or len({k[0] for k in keys}) == len(keys)
    write_report(result.where("false"), folder)
    files = data_files(folder)
    assert len(files) == 1
    assert open(files[0], encoding="utf-8").read().splitlines() == [
        "VEH_BODY_STYL_ID,PRSN_ETHNICITY_ID,TOTAL_CNT"]


def test_failed_report_leaves_the_old_one(spark):
    folder = f"{scratch()}/report"
    write_report(spark.range(3), folder)
    failing = spark.range(3).select(F.raise_error(F.lit("made up for the test")).alias("id"))
    with pytest.raises(Exception, match="made up"):
        write_report(failing, folder)
    assert scan_csv(spark, folder).count() == 3
    assert os.listdir(os.path.dirname(folder)) == ["report"]
    write_report(spark.range(5), folder)
    assert scan_csv(spark, folder).count() == 5 and len(data_files(folder)) == 1


def test_report_replaces_a_folder_of_several_files(spark):
    folder = f"{scratch()}/report"
    export_table(spark.range(8).repartition(3), folder)
    write_report(spark.range(2), folder)
    assert scan_csv(spark, folder).count() == 2 and len(data_files(folder)) == 1


def test_export_keeps_outer_spaces_and_all_rows(spark):
    # Made-up charge texts with outer spaces, as raw exports carry them.
    df = spark.createDataFrame([(1, "  SPEEDING  "), (1, "  SPEEDING  "), (2, None)],
                               "CRASH_ID bigint, CHARGE string")
    folder = f"{scratch()}/extract"
    assert export_table(df, folder) == 3
    back = scan_csv(spark, folder, types={"CRASH_ID": TABLE_TYPES["charges"]["CRASH_ID"]})
    assert bag(back.collect()) == bag(df.collect())


def test_lazy_tables_missing_file_is_fine_until_used(spark, sf0001):
    paths = {"units": f"{sf0001}/units.parquet", "restrictions": f"{scratch()}/missing.parquet"}
    tables = load_tables(spark, paths, fmt="parquet")
    assert tables.units.count() > 0
    with pytest.raises(Exception):
        tables["restrictions"].count()
    counts = {r[0]: r[1] for r in table_row_counts(tables, ["units"]).collect()}
    assert counts == {"units": spark.read.parquet(paths["units"]).count()}


def test_parquet_tables_get_known_types(spark):
    # Made-up text-typed columns, as an untyped columnar export would hold them.
    df = spark.createDataFrame([("1", "2", "NA")], "CRASH_ID string, UNIT_NBR string, DEATH_CNT string")
    folder = f"{scratch()}/u.parquet"
    df.write.parquet(folder)
    t = load_tables(spark, {"units": folder}, fmt="parquet")
    row = t.units.collect()[0]
    assert (row["CRASH_ID"], row["UNIT_NBR"], row["DEATH_CNT"]) == (1, 2, None)
    assert dict(t.units.dtypes)["CRASH_ID"] == "bigint"
    assert t.units.where(F.col("DEATH_CNT") == 1).count() == 0


def test_multi_line_values_need_the_option(spark):
    # A made-up narrative with a line break inside a quoted value.
    path = write_text(f"{scratch()}/crashes.csv",
                      'CRASH_ID,INVESTIGATOR_NARRATIVE\n1,"UNIT 1 STOPPED.\nUNIT 2 DID NOT"\n2,CLEAR\n')
    rows = scan_csv(spark, path, types=TABLE_TYPES["crashes"], multiLine="true").collect()
    assert [(r[0], r[1]) for r in sorted(rows)] == [(1, "UNIT 1 STOPPED.\nUNIT 2 DID NOT"),
                                                    (2, "CLEAR")]
