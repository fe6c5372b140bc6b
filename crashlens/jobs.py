"""Named jobs: each opens the tables it needs from a data folder and returns a lazy result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
columnar table per name (``<data_dir>/units.parquet`` and so on), and returns
a DataFrame without running it. Jobs that write (report files, extracts,
quarantines, stream sinks) put their output in a fresh folder below the
cluster's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.versions import append_reduced, latest_versions, read_reduced
from crashlens.plans import (
    amendments, blocks, comparisons, editions, estimates, models, narratives, networks, odds,
    patterns, publication, quality, questions, reports, sites, tiles, trends, vehicles)
from crashlens.plans.batch import REPORTS, run_reports
from crashlens.schema import RECORD_TABLES, REPORT_TABLES, VERSION_KEY
from crashlens.session import fresh_dir, stored
from crashlens.sources.csv import export_table, scan_csv, write_report
from crashlens.sources.ingest import read_typed_csv
from crashlens.sources.tables import CrashTables, load_tables, table_row_counts

log = logging.getLogger(__name__)


def open_tables(spark: SparkSession, data_dir: str) -> CrashTables:
    """The crash-record tables stored as ``<data_dir>/<name>.parquet``."""
    return CrashTables.from_folder(spark, data_dir, fmt="parquet")


# Safety reports --------------------------------------------------------------

def male_fatal_crash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.male_fatal_crash_count(open_tables(spark, data_dir).persons)


def motorcycle_unit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.motorcycle_unit_count(open_tables(spark, data_dir).units)


def female_license_state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.female_license_state_leaders(open_tables(spark, data_dir).persons)


def make_casualty_rank_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.make_casualty_rank_band(open_tables(spark, data_dir).units)


def body_style_top_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.body_style_top_ethnicity(t.units, t.persons)


def alcohol_zip_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alcohol_zip_top5(open_tables(spark, data_dir).persons)


def insured_damage_crash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.insured_damage_crash_count(t.units, t.damages)


def speeding_make_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.speeding_make_top5(t.units, t.charges, t.persons)


def color_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.color_top10(open_tables(spark, data_dir).units)


def plate_state_top25(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plate_state_top25(open_tables(spark, data_dir).units)


def speeding_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.speeding_stage_counts(t.units, t.charges, t.persons)


# Building blocks on the crash tables -----------------------------------------

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.project_columns(open_tables(spark, data_dir).persons)


def keep_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.keep_equal(open_tables(spark, data_dir).persons)


def drop_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.drop_equal(open_tables(spark, data_dir).units)


def drop_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.drop_placeholders(open_tables(spark, data_dir).persons)


def keep_like(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.keep_like(open_tables(spark, data_dir).units)


def drop_like(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.drop_like(open_tables(spark, data_dir).persons)


def drop_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.drop_null(open_tables(spark, data_dir).persons)


def keep_any_like(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.keep_any_like(open_tables(spark, data_dir).units)


def keep_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.keep_all(open_tables(spark, data_dir).units)


def keep_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.keep_range(open_tables(spark, data_dir).units)


def join_on_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return blocks.join_on_keys(t.units, t.persons)


def shared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return blocks.shared_keys(t.units, t.damages)


def join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return blocks.join_chain(t.units, t.charges, t.persons)


def keep_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.keep_top_values(open_tables(spark, data_dir).units)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.count_rows(open_tables(spark, data_dir).persons)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.distinct_rows(open_tables(spark, data_dir).persons)


def count_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.count_distinct_rows(open_tables(spark, data_dir).persons)


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.count_by(open_tables(spark, data_dir).persons)


def count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return blocks.count_pairs(t.units, t.persons)


def sum_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.sum_by(open_tables(spark, data_dir).units)


def rank_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.rank_overall(open_tables(spark, data_dir).units)


def rank_within(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return blocks.rank_within(t.units, t.persons)


def leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.leaders(open_tables(spark, data_dir).persons)


def top_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.top_ranks(open_tables(spark, data_dir).persons)


def rank_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.rank_band(open_tables(spark, data_dir).units)


def group_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.group_leaders(open_tables(spark, data_dir).units)


# Current crash versions and crash-level analyses ------------------------------

def crash_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges all report versions into a fresh current-crash table and reads it back."""
    target = fresh_dir(spark, "current_crashes")
    append_reduced(spark, target, open_tables(spark, data_dir).crashes, latest_versions)
    return read_reduced(spark, target, latest_versions)


def crash_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.crash_snapshot_as_of(open_tables(spark, data_dir).crashes)


def fatal_crashes_by_county_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.fatal_crashes_by_county_month(open_tables(spark, data_dir).crashes)


def crash_hour_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.crash_hour_weekday_counts(open_tables(spark, data_dir).crashes)


def rolling_28_day_fatal_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_28_day_fatal_crashes(open_tables(spark, data_dir).crashes)


def report_lag_median_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.report_lag_median_by_county(open_tables(spark, data_dir).crashes)


def speed_limit_fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.speed_limit_fatality_rate(open_tables(spark, data_dir).crashes)


def late_report_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.late_report_share_by_month(open_tables(spark, data_dir).crashes)


def unlicensed_driver_share_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return trends.unlicensed_driver_share_by_county(t.persons, t.crashes)


def alcohol_positive_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.alcohol_positive_rate_by_age(open_tables(spark, data_dir).persons)


def crash_severity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return trends.crash_severity_reconciliation(t.crashes, t.persons)


def vehicle_repeat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return trends.vehicle_repeat_history(t.units, t.crashes)


def units_per_crash_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.units_per_crash_histogram(open_tables(spark, data_dir).units)


def multi_vehicle_fatal_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return trends.multi_vehicle_fatal_crashes(t.units, t.persons)


def motorcycle_helmet_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return trends.motorcycle_helmet_injury(t.units, t.persons)


def motorcycle_endorsement_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return trends.motorcycle_endorsement_gap(t.units, t.endorsements)


def injury_severity_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return trends.injury_severity_by_body_style(t.units, t.persons)


def contributing_factor_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.contributing_factor_top10(open_tables(spark, data_dir).units)


def top_makes_per_plate_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_makes_per_plate_state(open_tables(spark, data_dir).units)


def casualty_rollup_state_make(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.casualty_rollup_state_make(open_tables(spark, data_dir).units)


# Data quality ---------------------------------------------------------------

def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows per table; rows of one report version are copies of each other."""
    return quality.duplicate_row_audit(open_tables(spark, data_dir), RECORD_TABLES,
                                       keys={"crashes": VERSION_KEY})


def unit_key_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audits unit keys; conflicting keys' rows are written to a quarantine table."""
    units = open_tables(spark, data_dir).units
    clean, conflicts, audit = quality.split_unit_keys(units)
    out = fresh_dir(spark, "unit_key_quarantine")
    conflicts.write.parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/clean")
    audit.write.parquet(f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")


def orphan_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes clean and orphan child rows per source, then summarises the quarantine."""
    t = open_tables(spark, data_dir)
    out = fresh_dir(spark, "orphan_quarantine")
    for name in quality.ORPHAN_SOURCES:
        quality.tag_orphans(t.units, t[name]).write.partitionBy("orphan").parquet(f"{out}/{name}")
    orphans = {}
    for name in quality.ORPHAN_SOURCES:
        schema = T.StructType(t[name].schema.fields + [T.StructField("orphan", T.BooleanType())])
        tagged = spark.read.schema(schema).parquet(f"{out}/{name}")
        orphans[name] = tagged.where(F.col("orphan")).drop("orphan")
    return quality.orphan_summary(orphans)


def code_value_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rows with unlisted coded values for review, and summarises what was written."""
    t = open_tables(spark, data_dir)
    counts = []
    for name in ("units", "persons"):
        fields = quality.coded_fields(t.codebook, t[name])
        flagged = stored(quality.invalid_code_rows(t[name], t.codebook, fields), "code_review")
        counts.append(quality.invalid_code_counts(flagged, fields))
    return (counts[0].unionByName(counts[1]).groupBy("field_name", "code_value")
            .agg(F.sum("row_count").alias("row_count")))


def death_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return quality.death_count_reconciliation(t.units, t.persons)


def citation_reuse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.citation_reuse_audit(open_tables(spark, data_dir).charges)


def vin_check_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes flagged motor-vehicle rows to a quarantine table and reads them back."""
    out = fresh_dir(spark, "vin_quarantine")
    quality.vin_check_quarantine(open_tables(spark, data_dir).units).write.parquet(out)
    return spark.read.parquet(out)


# Estimates and samples -------------------------------------------------------

def approx_distinct_crashes_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_crashes_by_make(open_tables(spark, data_dir).units)


def approx_age_quantiles_by_person_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_age_quantiles_by_person_type(open_tables(spark, data_dir).persons)


def approx_frequent_driver_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_frequent_driver_zips(open_tables(spark, data_dir).persons)


def stratified_person_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.stratified_person_sample(open_tables(spark, data_dir).persons)


# Loading, writing and the report batch ---------------------------------------

def table_paths(data_dir: str, names, fmt: str = "parquet") -> dict[str, str]:
    """Name-to-location map of tables stored as ``<data_dir>/<name>.<fmt>``."""
    return {n: f"{data_dir.rstrip('/')}/{n}.{fmt}" for n in names}


def table_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens the six report tables from a name-to-location map and counts their rows."""
    tables = load_tables(spark, table_paths(data_dir, REPORT_TABLES), fmt="parquet")
    return table_row_counts(tables)


def report_destinations(spark: SparkSession) -> dict[str, str]:
    """Fresh output folders for the eight reports."""
    base = fresh_dir(spark, "reports")
    return {name: f"{base}/{name}" for name in REPORTS}


def report_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the eight reports into fresh folders and returns the written row counts."""
    tables = load_tables(spark, table_paths(data_dir, REPORT_TABLES), fmt="parquet")
    return run_reports(tables, report_destinations(spark))


def report_file_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the body-style ethnicity report as one CSV file and reads it back typed."""
    t = open_tables(spark, data_dir)
    folder = fresh_dir(spark, "report_file")
    write_report(reports.body_style_top_ethnicity(t.units, t.persons), folder,
                 ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"])
    types = {"VEH_BODY_STYL_ID": T.StringType(), "PRSN_ETHNICITY_ID": T.StringType(),
             "TOTAL_CNT": T.LongType()}
    return scan_csv(spark, folder, types=types)


def male_person_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports every male person row to CSV in parallel files and reads the export back.

    The number of written rows goes to the log.
    """
    folder = fresh_dir(spark, "male_persons")
    rows = export_table(reports.person_extract(open_tables(spark, data_dir).persons), folder)
    log.info("%d rows written to %s", rows, folder)
    return read_typed_csv(spark, folder, "persons")


REPORT_FILE_WRITE_SQL = reports.BODY_STYLE_TOP_ETHNICITY_SQL


# Networks -------------------------------------------------------------------

def vin_crash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.vin_crash_components(open_tables(spark, data_dir).units)


def zip_coinvolvement_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.zip_coinvolvement_rank(open_tables(spark, data_dir).persons)


# Learned models -------------------------------------------------------------

def person_fatality_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return models.person_fatality_risk_scores(t.persons, t.units, t.crashes,
                                              model_path=fresh_dir(spark, "fatality_model"))


def injury_severity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return models.injury_severity_classifier(t.persons, t.units, t.crashes,
                                             model_path=fresh_dir(spark, "severity_model"))


def unit_casualty_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return models.unit_casualty_regression(t.units, t.persons, t.crashes,
                                           model_path=fresh_dir(spark, "casualty_model"))


def crash_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.crash_location_clusters(open_tables(spark, data_dir).crashes,
                                          model_path=fresh_dir(spark, "hotspot_model"))


# Questions as worded --------------------------------------------------------

def alcohol_factor_zip_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return questions.alcohol_factor_zip_top5(t.units, t.persons)


def insured_high_damage_crash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return questions.insured_high_damage_crash_count(t.units, t.damages)


def weather_light_fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.weather_light_fatality_rate(open_tables(spark, data_dir).crashes)


def driver_zip_quarter_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return trends.driver_zip_quarter_trend(t.persons, t.crashes)


def narrative_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return narratives.narrative_keyword_counts(open_tables(spark, data_dir).crashes)


def female_crash_state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.female_crash_state_leaders(open_tables(spark, data_dir).persons)


def offence_state_speeding_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return questions.offence_state_speeding_makes(t.units, t.charges, t.persons)


def licence_restriction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return trends.licence_restriction_outcomes(t.restrictions, t.persons, t.crashes)


def restriction_compliance_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return trends.restriction_compliance_gap(t.restrictions, t.persons, t.crashes)


def seasonal_county_fatality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.seasonal_county_fatality_index(open_tables(spark, data_dir).crashes)


def endorsement_vehicle_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return trends.endorsement_vehicle_mismatch(t.units, t.endorsements)


def repeat_speeding_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return trends.repeat_speeding_vins(t.units, t.charges, t.crashes)


def county_severity_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.county_severity_mix_shift(open_tables(spark, data_dir).crashes)


def charged_motorcycle_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return questions.charged_motorcycle_units(t.units, t.charges)


def charged_driver_speeding_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return questions.charged_driver_speeding_makes(t.units, t.charges, t.persons)


def night_crash_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return questions.night_crash_share_by_age(t.persons, t.crashes)


# Sites, patterns and risk factors --------------------------------------------

def crash_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.crash_site_history(open_tables(spark, data_dir).crashes)


def fatal_circumstance_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return patterns.fatal_circumstance_patterns(t.crashes, t.units)


def severe_injury_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return odds.severe_injury_odds_ratios(t.persons, t.crashes)


# Tables for others ------------------------------------------------------------

def crash_amendment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return amendments.crash_amendment_log(open_tables(spark, data_dir).crashes)


def person_public_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the public person table and reads it back; logs how many persons are withheld."""
    t = open_tables(spark, data_dir)
    folder = fresh_dir(spark, "public_persons")
    withheld = publication.publish_persons(t.persons, t.crashes, folder)
    log.info("%d persons withheld from %s", withheld, folder)
    return spark.read.parquet(folder)


def crash_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the summary table for later analyses and reads it back."""
    t = open_tables(spark, data_dir)
    folder = fresh_dir(spark, "crash_summary")
    publication.crash_summary_table(t.crashes, t.units, t.persons, t.charges,
                                    t.damages).write.parquet(folder)
    return spark.read.parquet(folder)


def crash_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the tile table for the map, sorted so that a view reads few blocks, and reads it back."""
    found = tiles.crash_map_tiles(open_tables(spark, data_dir).crashes)
    return stored(found.sortWithinPartitions("zoom", "tile_x", "tile_y"), "map_tiles")


def vehicle_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the master table of vehicles and reads it back."""
    t = open_tables(spark, data_dir)
    return stored(vehicles.vehicle_master_records(t.units, t.crashes), "vehicle_master")


# Comparisons ------------------------------------------------------------------

def county_death_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return comparisons.county_death_ratio(t.persons, t.crashes)


def crash_count_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.crash_count_nowcast(open_tables(spark, data_dir).crashes)


def report_edition_changes(spark: SparkSession, data_dir: str,
                           cutoff: str = "2023-07-01 00:00:00") -> DataFrame:
    """Changes of the reports since ``cutoff``; the records known by then are stored once for all."""
    new = load_tables(spark, table_paths(data_dir, tuple(editions.REPORT_COLUMNS)), fmt="parquet")
    old = editions.records_as_of(new, open_tables(spark, data_dir).crashes, cutoff)
    return editions.report_edition_changes({n: stored(df, "edition") for n, df in old.items()}, new)
