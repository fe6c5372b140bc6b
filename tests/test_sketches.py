"""Approximate aggregates and the stratified sample, against exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators.sketches import stratified_sample
from tests.conftest import bag


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_within_bounds(spark, which, request):
    d = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in jobs.approx_distinct_crashes_by_make(spark, d).collect()}
    exact = dict(duckdb.sql(f"SELECT VEH_MAKE_ID, count(DISTINCT CRASH_ID) FROM "
                            f"'{d}/units.parquet' GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for make, n in exact.items():
        assert abs(got[make] - n) <= 0.05 * n
        if n < 100:
            assert got[make] == n


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    got = {r[0]: r for r in jobs.approx_age_quantiles_by_person_type(spark, sf001).collect()}
    ages = duckdb.sql(f"SELECT PRSN_TYPE_ID, list(PRSN_AGE ORDER BY PRSN_AGE) FROM "
                      f"'{sf001}/persons.parquet' WHERE PRSN_AGE IS NOT NULL GROUP BY 1").fetchall()
    for ptype, values in ages:
        n = len(values)
        for name, q in (("age_p25", 0.25), ("age_p50", 0.5), ("age_p75", 0.75), ("age_p90", 0.9)):
            target = math.ceil(q * n)
            v = got[ptype][name]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_frequent_zips(spark, sf001):
    got = {r[0]: r[1] for r in jobs.approx_frequent_driver_zips(spark, sf001).collect()}
    counts = dict(duckdb.sql(f"SELECT DRVR_ZIP, count(*) FROM '{sf001}/persons.parquet' "
                             f"WHERE DRVR_ZIP IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    for z, c in counts.items():
        if c >= 0.01 * n:
            assert z in got
        if c < 0.005 * n:
            assert z not in got
    for z, est in got.items():
        assert abs(est - counts[z]) <= 0.001 * n


def test_stratified_sample_bounds_and_determinism(spark, sf001):
    sample = jobs.stratified_person_sample(spark, sf001)
    again = jobs.stratified_person_sample(spark, sf001)
    persons = spark.read.parquet(f"{sf001}/persons.parquet")
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    assert (sample.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").count()
            == persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").count())
    injured = ["SUSPECTED SERIOUS INJURY", "SUSPECTED MINOR INJURY", "POSSIBLE INJURY"]
    for cond, p in ((F.col("PRSN_INJRY_SEV_ID").isin(injured), 0.1),
                    (~F.coalesce(F.col("PRSN_INJRY_SEV_ID").isin(injured + ["KILLED"]),
                                 F.lit(False)), 0.01)):
        n = persons.where(cond).count()
        k = sample.where(cond).count()
        assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_sample_does_not_depend_on_the_split(spark, sf001):
    persons = spark.read.parquet(f"{sf001}/persons.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    for size in (before, "20000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(bag(jobs.stratified_person_sample(spark, sf001).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1]
    # Rows without a file are told apart by content and copy.
    made = spark.createDataFrame([("NOT INJURED",)] * 4000, "PRSN_INJRY_SEV_ID string")
    kept = [stratified_sample(made.repartition(n), F.col("PRSN_INJRY_SEV_ID"), {}, 0.25).count()
            for n in (2, 7)]
    assert kept[0] == kept[1] and 890 < kept[0] < 1110
    assert persons.count() > sum(samples[0].values()) > 0
