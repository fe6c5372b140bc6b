"""The report batch: one file per report, counts read back, restart with ``only``."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from crashlens.plans.batch import REPORTS, run_reports
from crashlens.sources.tables import load_tables

NAMES = ("units", "persons", "charges", "damages", "endorsements", "restrictions")


def part_files(folder: str) -> list[str]:
    return sorted(p for p in glob.glob(f"{folder}/part-*") if not p.endswith(".crc"))


@pytest.fixture()
def setup(spark, sf0001):
    tables = load_tables(spark, {n: f"{sf0001}/{n}.parquet" for n in NAMES}, fmt="parquet")
    base = tempfile.mkdtemp(prefix="crashlens-batch-")
    return tables, {n: f"{base}/{n}" for n in REPORTS}


def test_run_writes_one_file_per_report_with_header(setup):
    tables, dest = setup
    counts = {r["report"]: r["row_count"] for r in run_reports(tables, dest).collect()}
    assert set(counts) == set(REPORTS)
    for name, folder in dest.items():
        files = part_files(folder)
        assert len(files) == 1
        lines = open(files[0], encoding="utf-8").read().splitlines()
        assert len(lines) - 1 == counts[name]
        assert lines[0].split(",")[0] in ("MALE_KILLED_COUNT", "TWO_WHEELERS_BOOKED_COUNT",
                                          "DRVR_LIC_STATE_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID",
                                          "DRVR_ZIP", "DISTINCT_CRASH_IDS_COUNT")
    for name in ("analysis1", "analysis2", "analysis7"):
        assert counts[name] == 1


def test_ranked_files_are_sorted_by_rank(setup):
    tables, dest = setup
    run_reports(tables, dest, only=["analysis6"]).collect()
    lines = open(part_files(dest["analysis6"])[0], encoding="utf-8").read().splitlines()[1:]
    ranks = [int(line.rsplit(",", 1)[1]) for line in lines]
    assert ranks == sorted(ranks)


def test_resume_leaves_other_folders_and_is_idempotent(setup):
    tables, dest = setup
    run_reports(tables, dest, only=["analysis1", "analysis2", "analysis3", "analysis4"]).collect()
    before = {n: (part_files(dest[n]), os.path.getmtime(part_files(dest[n])[0]))
              for n in ("analysis1", "analysis2", "analysis3", "analysis4")}
    rest = ["analysis5", "analysis6", "analysis7", "analysis8"]
    first = sorted(map(tuple, run_reports(tables, dest, only=rest).collect()))
    again = sorted(map(tuple, run_reports(tables, dest, only=rest).collect()))
    assert first == again and [r[0] for r in first] == rest
    for n, (files, mtime) in before.items():
        assert part_files(dest[n]) == files and os.path.getmtime(files[0]) == mtime
    full_dest = {n: dest[n] + "-full" for n in REPORTS}
    full = dict(map(tuple, run_reports(tables, full_dest).collect()))
    for n in REPORTS:
        a = open(part_files(dest[n])[0], encoding="utf-8").read()
        b = open(part_files(full_dest[n])[0], encoding="utf-8").read()
        assert a == b, n
        assert full[n] == len(a.splitlines()) - 1


def test_unknown_report_name_writes_nothing(setup):
    tables, dest = setup
    with pytest.raises(ValueError):
        run_reports(tables, dest, only=["analysis1", "analysis9"])
    assert not os.path.exists(dest["analysis1"])
