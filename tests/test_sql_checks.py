"""Every job with a SQL statement of what it returns, compared with DuckDB on the same tables.

Runs on the sf0.01 tables and on the ``odd`` tables (NULLs, repeated rows,
repeated keys). Column names must match and rows must match as multisets.
"""

from __future__ import annotations

import duckdb
import pytest

from crashlens import jobs
from crashlens.plans import (
    amendments, batch, blocks, comparisons, editions, estimates, narratives, patterns, publication,
    quality, questions, reports, sites, tiles, trends, vehicles)
from crashlens.sources import tables
from tests.conftest import bag

TABLES = ("crashes", "units", "persons", "charges", "damages", "endorsements", "restrictions",
          "codebook")

CASES = {
    "male_fatal_crash_count": (jobs.male_fatal_crash_count, reports.MALE_FATAL_CRASH_COUNT_SQL),
    "motorcycle_unit_count": (jobs.motorcycle_unit_count, reports.MOTORCYCLE_UNIT_COUNT_SQL),
    "female_license_state_leaders": (jobs.female_license_state_leaders,
                                     reports.FEMALE_LICENSE_STATE_LEADERS_SQL),
    "make_casualty_rank_band": (jobs.make_casualty_rank_band, reports.MAKE_CASUALTY_RANK_BAND_SQL),
    "body_style_top_ethnicity": (jobs.body_style_top_ethnicity,
                                 reports.BODY_STYLE_TOP_ETHNICITY_SQL),
    "alcohol_zip_top5": (jobs.alcohol_zip_top5, reports.ALCOHOL_ZIP_TOP5_SQL),
    "insured_damage_crash_count": (jobs.insured_damage_crash_count,
                                   reports.INSURED_DAMAGE_CRASH_COUNT_SQL),
    "speeding_make_top5": (jobs.speeding_make_top5, reports.SPEEDING_MAKE_TOP5_SQL),
    "color_top10": (jobs.color_top10, reports.COLOR_TOP10_SQL),
    "plate_state_top25": (jobs.plate_state_top25, reports.PLATE_STATE_TOP25_SQL),
    "speeding_stage_counts": (jobs.speeding_stage_counts, reports.SPEEDING_STAGE_COUNTS_SQL),
    "male_person_extract": (jobs.male_person_extract, reports.MALE_PERSON_EXTRACT_SQL),
    "project_columns": (jobs.project_columns, blocks.PROJECT_COLUMNS_SQL),
    "keep_equal": (jobs.keep_equal, blocks.KEEP_EQUAL_SQL),
    "drop_equal": (jobs.drop_equal, blocks.DROP_EQUAL_SQL),
    "drop_placeholders": (jobs.drop_placeholders, blocks.DROP_PLACEHOLDERS_SQL),
    "keep_like": (jobs.keep_like, blocks.KEEP_LIKE_SQL),
    "drop_like": (jobs.drop_like, blocks.DROP_LIKE_SQL),
    "drop_null": (jobs.drop_null, blocks.DROP_NULL_SQL),
    "keep_any_like": (jobs.keep_any_like, blocks.KEEP_ANY_LIKE_SQL),
    "keep_all": (jobs.keep_all, blocks.KEEP_ALL_SQL),
    "keep_range": (jobs.keep_range, blocks.KEEP_RANGE_SQL),
    "join_on_keys": (jobs.join_on_keys, blocks.JOIN_ON_KEYS_SQL),
    "shared_keys": (jobs.shared_keys, blocks.SHARED_KEYS_SQL),
    "join_chain": (jobs.join_chain, blocks.JOIN_CHAIN_SQL),
    "keep_top_values": (jobs.keep_top_values, blocks.KEEP_TOP_VALUES_SQL),
    "count_rows": (jobs.count_rows, blocks.COUNT_ROWS_SQL),
    "distinct_rows": (jobs.distinct_rows, blocks.DISTINCT_ROWS_SQL),
    "count_distinct_rows": (jobs.count_distinct_rows, blocks.COUNT_DISTINCT_ROWS_SQL),
    "count_by": (jobs.count_by, blocks.COUNT_BY_SQL),
    "count_pairs": (jobs.count_pairs, blocks.COUNT_PAIRS_SQL),
    "sum_by": (jobs.sum_by, blocks.SUM_BY_SQL),
    "rank_overall": (jobs.rank_overall, blocks.RANK_OVERALL_SQL),
    "rank_within": (jobs.rank_within, blocks.RANK_WITHIN_SQL),
    "leaders": (jobs.leaders, blocks.LEADERS_SQL),
    "top_ranks": (jobs.top_ranks, blocks.TOP_RANKS_SQL),
    "rank_band": (jobs.rank_band, blocks.RANK_BAND_SQL),
    "group_leaders": (jobs.group_leaders, blocks.GROUP_LEADERS_SQL),
    "approx_frequent_driver_zips": (jobs.approx_frequent_driver_zips,
                                    estimates.APPROX_FREQUENT_DRIVER_ZIPS_SQL),
    "table_load_counts": (jobs.table_load_counts, tables.TABLE_LOAD_COUNTS_SQL),
    "report_batch_run": (jobs.report_batch_run, batch.REPORT_BATCH_RUN_SQL),
    "report_file_write": (jobs.report_file_write, jobs.REPORT_FILE_WRITE_SQL),
    "alcohol_factor_zip_top5": (jobs.alcohol_factor_zip_top5, questions.ALCOHOL_FACTOR_ZIP_TOP5_SQL),
    "insured_high_damage_crash_count": (jobs.insured_high_damage_crash_count,
                                        questions.INSURED_HIGH_DAMAGE_CRASH_COUNT_SQL),
    "weather_light_fatality_rate": (jobs.weather_light_fatality_rate,
                                    questions.WEATHER_LIGHT_FATALITY_RATE_SQL),
    "driver_zip_quarter_trend": (jobs.driver_zip_quarter_trend, trends.DRIVER_ZIP_QUARTER_TREND_SQL),
    "narrative_keyword_counts": (jobs.narrative_keyword_counts,
                                 narratives.NARRATIVE_KEYWORD_COUNTS_SQL),
    "female_crash_state_leaders": (jobs.female_crash_state_leaders,
                                   questions.FEMALE_CRASH_STATE_LEADERS_SQL),
    "offence_state_speeding_makes": (jobs.offence_state_speeding_makes,
                                     questions.OFFENCE_STATE_SPEEDING_MAKES_SQL),
}
for _name in ("crash_latest_upsert", "crash_snapshot_as_of", "fatal_crashes_by_county_month",
              "crash_hour_weekday_counts", "rolling_28_day_fatal_crashes",
              "report_lag_median_by_county", "speed_limit_fatality_rate",
              "late_report_share_by_month", "unlicensed_driver_share_by_county",
              "alcohol_positive_rate_by_age", "licence_restriction_outcomes",
              "restriction_compliance_gap", "seasonal_county_fatality_index",
              "endorsement_vehicle_mismatch", "repeat_speeding_vins",
              "county_severity_mix_shift",
              "crash_severity_reconciliation", "vehicle_repeat_history",
              "units_per_crash_histogram", "multi_vehicle_fatal_crashes",
              "motorcycle_helmet_injury", "motorcycle_endorsement_gap",
              "injury_severity_by_body_style", "contributing_factor_top10",
              "top_makes_per_plate_state", "casualty_rollup_state_make"):
    CASES[_name] = (getattr(jobs, _name), getattr(trends, _name.upper() + "_SQL"))
for _name in ("duplicate_row_audit", "unit_key_validation", "orphan_row_quarantine",
              "code_value_validation", "death_count_reconciliation", "citation_reuse_audit",
              "vin_check_quarantine"):
    CASES[_name] = (getattr(jobs, _name), getattr(quality, _name.upper() + "_SQL"))
for _plans, _name in ((sites, "crash_site_history"), (patterns, "fatal_circumstance_patterns"),
                      (amendments, "crash_amendment_log"), (publication, "person_public_release"),
                      (publication, "crash_summary_table"), (questions, "charged_motorcycle_units"),
                      (questions, "charged_driver_speeding_makes"),
                      (questions, "night_crash_share_by_age"),
                      (comparisons, "county_death_ratio"), (comparisons, "crash_count_nowcast"),
                      (tiles, "crash_map_tiles"), (editions, "report_edition_changes"),
                      (vehicles, "vehicle_master_records")):
    CASES[_name] = (getattr(jobs, _name), getattr(_plans, _name.upper() + "_SQL"))


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, cons, which, name):
    data_dir, con = cons[which]
    job, sql = CASES[name]
    df = job(spark, data_dir)
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    assert bag(df.collect()) == bag(rel.fetchall())
