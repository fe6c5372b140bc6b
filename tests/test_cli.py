"""The command line runs the batch and the ingest end to end."""

from __future__ import annotations

import glob
import tempfile

from crashlens.cli import main


def test_reports_from_parquet_folder(spark, sf0001, capsys):
    out = tempfile.mkdtemp(prefix="crashlens-cli-")
    assert main(["reports", "--tables-dir", sf0001, "--fmt", "parquet", "--out-dir", out,
                 "--only", "analysis1", "analysis6"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in lines] == ["analysis1", "analysis6"]
    assert len(glob.glob(f"{out}/analysis1/part-*.csv")) == 1
    assert not glob.glob(f"{out}/analysis2")


def test_ingest_exports(spark, sf0001, capsys):
    base = tempfile.mkdtemp(prefix="crashlens-cli-")
    spark.read.parquet(f"{sf0001}/damages.parquet").write.option("header", "true").csv(
        f"{base}/damages_csv")
    assert main(["ingest", "--export", f"damages={base}/damages_csv", "--out-dir",
                 f"{base}/typed"]) == 0
    name, read, written = capsys.readouterr().out.strip().split("\t")
    n = spark.read.parquet(f"{sf0001}/damages.parquet").count()
    assert (name, int(read), int(written)) == ("damages", n, n)
