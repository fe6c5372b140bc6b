"""Plan properties: lazy building, rank-limit pushdown, pushed filters, pruned scans,
no Python UDFs and no Cartesian products."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators import ranking
from crashlens.plans import quality, reports, trends
from crashlens.sources.tables import CrashTables

BUILDERS = {
    "male_fatal_crash_count": lambda t: reports.male_fatal_crash_count(t.persons),
    "female_license_state_leaders": lambda t: reports.female_license_state_leaders(t.persons),
    "make_casualty_rank_band": lambda t: reports.make_casualty_rank_band(t.units),
    "body_style_top_ethnicity": lambda t: reports.body_style_top_ethnicity(t.units, t.persons),
    "alcohol_zip_top5": lambda t: reports.alcohol_zip_top5(t.persons),
    "insured_damage_crash_count": lambda t: reports.insured_damage_crash_count(t.units, t.damages),
    "speeding_make_top5": lambda t: reports.speeding_make_top5(t.units, t.charges, t.persons),
    "fatal_crashes_by_county_month": lambda t: trends.fatal_crashes_by_county_month(t.crashes),
    "rolling_28_day_fatal_crashes": lambda t: trends.rolling_28_day_fatal_crashes(t.crashes),
    "report_lag_median_by_county": lambda t: trends.report_lag_median_by_county(t.crashes),
    "unlicensed_driver_share_by_county":
        lambda t: trends.unlicensed_driver_share_by_county(t.persons, t.crashes),
    "multi_vehicle_fatal_crashes": lambda t: trends.multi_vehicle_fatal_crashes(t.units, t.persons),
    "injury_severity_by_body_style":
        lambda t: trends.injury_severity_by_body_style(t.units, t.persons),
    "vehicle_repeat_history": lambda t: trends.vehicle_repeat_history(t.units, t.crashes),
    "death_count_reconciliation":
        lambda t: quality.death_count_reconciliation(t.units, t.persons),
    "citation_reuse_audit": lambda t: quality.citation_reuse_audit(t.charges),
    "unit_key_validation": lambda t: quality.unit_key_validation(t.units),
}
LAZY_JOBS = sorted(BUILDERS)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def job_count(spark) -> int:
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_building_starts_no_job_and_plans_are_clean(spark, sf001, name):
    t = CrashTables.from_folder(spark, sf001)
    for table in ("crashes", "units", "persons", "charges", "damages"):
        t[table].schema
    before = job_count(spark)
    df = BUILDERS[name](t)
    assert job_count(spark) == before
    text = plan_text(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


@pytest.mark.parametrize("name", ["female_license_state_leaders", "make_casualty_rank_band",
                                  "alcohol_zip_top5", "speeding_make_top5", "color_top10",
                                  "plate_state_top25", "top_ranks", "rank_band",
                                  "top_makes_per_plate_state"])
def test_ranked_reports_limit_before_the_shuffle(spark, sf001, name):
    assert "WindowGroupLimit" in plan_text(getattr(jobs, name)(spark, sf001))


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(jobs.keep_equal(spark, sf001))
    assert "PushedFilters: [IsNotNull(PRSN_GNDR_ID), IsNotNull(DEATH_CNT), EqualTo(PRSN_GNDR_ID,MALE)" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.fatal_crashes_by_county_month(spark, sf001))
    assert "INVESTIGATOR_NARRATIVE" not in text
    text = plan_text(jobs.alcohol_zip_top5(spark, sf001))
    assert "ReadSchema: struct<PRSN_ALC_RSLT_ID:string,DRVR_ZIP:string>" in text


def test_fanout_counts_never_materialise_the_join(spark, sf001):
    t = CrashTables.from_folder(spark, sf001)
    df = reports.speeding_make_top5(t.units, t.charges, t.persons)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("Aggregate") >= 4


def test_top_ranks_contained_in_next_k(spark, sf001):
    p = spark.read.parquet(f"{sf001}/persons.parquet").where(F.col("DRVR_ZIP").isNotNull())
    counts = p.groupBy("DRVR_ZIP").count()
    for k in (1, 3, 5):
        a = {r[0] for r in ranking.top_ranks(counts, "count", k, "r").collect()}
        b = {r[0] for r in ranking.top_ranks(counts, "count", k + 1, "r").collect()}
        assert a <= b


def test_row_order_and_partitioning_do_not_matter(spark, sf001):
    t = CrashTables.from_folder(spark, sf001)
    shuffled = {n: t[n].repartition(13).orderBy(F.rand(3)) for n in ("units", "charges", "persons")}
    a = sorted(map(tuple, reports.speeding_make_top5(t.units, t.charges, t.persons).collect()))
    b = sorted(map(tuple, reports.speeding_make_top5(shuffled["units"], shuffled["charges"],
                                                     shuffled["persons"]).collect()))
    assert a == b


def test_doubling_inputs(spark, sf001):
    t = CrashTables.from_folder(spark, sf001)
    doubled_damages = t.damages.unionByName(t.damages)
    assert (reports.insured_damage_crash_count(t.units, doubled_damages).collect()
            == reports.insured_damage_crash_count(t.units, t.damages).collect())
    base = {r[0]: r[1] for r in reports.speeding_make_top5(t.units, t.charges, t.persons).collect()}
    doubled = {r[0]: r[1] for r in reports.speeding_make_top5(
        t.units, t.charges.unionByName(t.charges), t.persons).collect()}
    assert doubled == {k: 2 * v for k, v in base.items()}
