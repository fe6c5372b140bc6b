"""Results do not depend on the session time zone: crash times carry no zone."""

from __future__ import annotations

import duckdb
import pytest

from crashlens import jobs
from crashlens.plans import trends
from tests.conftest import bag

CASES = {
    "crash_hour_weekday_counts": trends.CRASH_HOUR_WEEKDAY_COUNTS_SQL,
    "rolling_28_day_fatal_crashes": trends.ROLLING_28_DAY_FATAL_CRASHES_SQL,
    "report_lag_median_by_county": trends.REPORT_LAG_MEDIAN_BY_COUNTY_SQL,
    "late_report_share_by_month": trends.LATE_REPORT_SHARE_BY_MONTH_SQL,
    "crash_snapshot_as_of": trends.CRASH_SNAPSHOT_AS_OF_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_in_a_zone_with_daylight_saving(spark, sf001, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW crashes AS SELECT * FROM '{sf001}/crashes.parquet'")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = getattr(jobs, name)(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert bag(got) == bag(con.sql(CASES[name]).fetchall())
