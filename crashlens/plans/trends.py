"""Crash-level safety analyses over current crash versions and their persons and units.

Most analyses take each crash once, in its highest report version. That
merge carries only the columns an analysis needs, so the long narrative text
is never shuffled. Joins that only feed counts are pre-aggregated per key on
both sides first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.calendar import day_of_week, hours_between, month_start
from crashlens.functions.values import (
    DRIVER_TYPES, FATAL_SEVERITY, contains, severity_label, severity_level)
from crashlens.operators.aggregates import count_by
from crashlens.operators.quantiles import exact_median_by
from crashlens.operators.ranking import top_ranks, top_ranks_within
from crashlens.operators.versions import as_of, latest_versions
from crashlens.plans.reports import KEY, MAKE_PLACEHOLDERS

# Latest version of each crash, in SQL, for the statements below.
LATEST_CRASHES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_SEQ_NBR DESC) AS rn FROM crashes)
WHERE rn = 1
"""


def _is_fatal() -> F.Column:
    return F.when(F.col("CRASH_SEV_ID") == FATAL_SEVERITY, 1).otherwise(0)


def crash_latest_upsert(crashes: DataFrame) -> DataFrame:
    """The current-crash table: per crash the row with the highest version number."""
    return latest_versions(crashes)


CRASH_LATEST_UPSERT_SQL = LATEST_CRASHES_SQL


def crash_snapshot_as_of(crashes: DataFrame, cutoff: str = "2023-07-01 00:00:00") -> DataFrame:
    """The current-crash table as it stood at ``cutoff``, from versions received by then."""
    return as_of(crashes, cutoff)


CRASH_SNAPSHOT_AS_OF_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_SEQ_NBR DESC) AS rn FROM crashes
  WHERE RPT_RECEIVED_TS <= TIMESTAMP '2023-07-01 00:00:00')
WHERE rn = 1
"""


def fatal_crashes_by_county_month(crashes: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per county and calendar month of the crash."""
    cur = latest_versions(crashes, cols=["RPT_CNTY_ID", "CRASH_DATE", "CRASH_SEV_ID"])
    return (cur.groupBy("RPT_CNTY_ID", month_start("CRASH_DATE").alias("crash_month"))
            .agg(F.count(F.lit(1)).alias("crash_count"),
                 F.sum(_is_fatal()).cast("bigint").alias("fatal_crash_count")))


FATAL_CRASHES_BY_COUNTY_MONTH_SQL = f"""
SELECT RPT_CNTY_ID, CAST(date_trunc('month', CRASH_DATE) AS DATE) AS crash_month,
       count(*) AS crash_count,
       CAST(sum(CASE WHEN CRASH_SEV_ID = 'K - FATAL INJURY' THEN 1 ELSE 0 END) AS BIGINT)
         AS fatal_crash_count
FROM ({LATEST_CRASHES_SQL}) GROUP BY 1, 2
"""


def crash_hour_weekday_counts(crashes: DataFrame) -> DataFrame:
    """Crash counts by day of week (1 = Sunday) and hour of day."""
    cur = latest_versions(crashes, cols=["CRASH_DATE"])
    return (cur.groupBy(day_of_week("CRASH_DATE").alias("day_of_week"),
                        F.hour("CRASH_DATE").alias("hour"))
            .agg(F.count(F.lit(1)).alias("crash_count")))


CRASH_HOUR_WEEKDAY_COUNTS_SQL = f"""
SELECT CAST(dayofweek(CRASH_DATE) + 1 AS INT) AS day_of_week, CAST(hour(CRASH_DATE) AS INT) AS hour,
       count(*) AS crash_count
FROM ({LATEST_CRASHES_SQL}) GROUP BY 1, 2
"""


def rolling_28_day_fatal_crashes(crashes: DataFrame, days: int = 28) -> DataFrame:
    """Per county and crash day, fatal crashes in the ``days`` days ending that day.

    Crashes are first counted per county and day, so the window runs over at
    most one row per day of each county, however many crashes a county has.
    """
    cur = latest_versions(crashes, cols=["RPT_CNTY_ID", "CRASH_DATE", "CRASH_SEV_ID"])
    daily = (cur.groupBy("RPT_CNTY_ID", F.to_date("CRASH_DATE").alias("crash_day"))
             .agg(F.sum(_is_fatal()).cast("bigint").alias("__fatal")))
    w = (Window.partitionBy("RPT_CNTY_ID").orderBy(F.unix_date("crash_day"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("RPT_CNTY_ID", "crash_day",
                        F.sum("__fatal").over(w).cast("bigint").alias("fatal_28d"))


ROLLING_28_DAY_FATAL_CRASHES_SQL = f"""
WITH d AS (SELECT RPT_CNTY_ID, CAST(CRASH_DATE AS DATE) AS crash_day,
                  sum(CASE WHEN CRASH_SEV_ID = 'K - FATAL INJURY' THEN 1 ELSE 0 END) AS f
           FROM ({LATEST_CRASHES_SQL}) GROUP BY 1, 2)
SELECT a.RPT_CNTY_ID, a.crash_day, CAST(sum(b.f) AS BIGINT) AS fatal_28d
FROM d a JOIN d b ON a.RPT_CNTY_ID IS NOT DISTINCT FROM b.RPT_CNTY_ID
  AND b.crash_day BETWEEN a.crash_day - INTERVAL 27 DAY AND a.crash_day
GROUP BY 1, 2
"""


def report_lag_median_by_county(crashes: DataFrame) -> DataFrame:
    """Exact median hours from crash to the first report's arrival, per county."""
    first = (crashes.where(F.col("RPT_SEQ_NBR") == 1)
             .select("CRASH_ID", "RPT_CNTY_ID", "CRASH_DATE", "RPT_RECEIVED_TS")
             .dropDuplicates(["CRASH_ID"]))
    lags = first.select("RPT_CNTY_ID",
                        hours_between("RPT_RECEIVED_TS", "CRASH_DATE").alias("lag_hours"))
    out = exact_median_by(lags, ["RPT_CNTY_ID"], "lag_hours", "median_lag_hours",
                          count_name="crash_count")
    return out.select("RPT_CNTY_ID", "crash_count", "median_lag_hours")


REPORT_LAG_MEDIAN_BY_COUNTY_SQL = """
SELECT RPT_CNTY_ID, count(*) AS crash_count,
       median(epoch_us(RPT_RECEIVED_TS) - epoch_us(CRASH_DATE)) / 3600000000.0 AS median_lag_hours
FROM (SELECT DISTINCT CRASH_ID, RPT_CNTY_ID, CRASH_DATE, RPT_RECEIVED_TS FROM crashes
      WHERE RPT_SEQ_NBR = 1)
GROUP BY 1
"""


def speed_limit_fatality_rate(crashes: DataFrame) -> DataFrame:
    """Share of crashes that were fatal, per posted speed limit (unknown limits left out)."""
    cur = latest_versions(crashes, cols=["CRASH_SPEED_LIMIT", "CRASH_SEV_ID"])
    kept = cur.where(F.col("CRASH_SPEED_LIMIT") >= 0)
    out = kept.groupBy("CRASH_SPEED_LIMIT").agg(
        F.count(F.lit(1)).alias("crash_count"),
        F.sum(_is_fatal()).cast("bigint").alias("fatal_count"))
    return out.withColumn("fatal_rate", F.col("fatal_count") / F.col("crash_count"))


SPEED_LIMIT_FATALITY_RATE_SQL = f"""
SELECT CRASH_SPEED_LIMIT, count(*) AS crash_count,
       CAST(sum(CASE WHEN CRASH_SEV_ID = 'K - FATAL INJURY' THEN 1 ELSE 0 END) AS BIGINT) AS fatal_count,
       sum(CASE WHEN CRASH_SEV_ID = 'K - FATAL INJURY' THEN 1 ELSE 0 END) / count(*) AS fatal_rate
FROM ({LATEST_CRASHES_SQL}) WHERE CRASH_SPEED_LIMIT >= 0 GROUP BY 1
"""


def late_report_share_by_month(crashes: DataFrame, late_days: int = 30) -> DataFrame:
    """Per crash month, report versions that arrived more than ``late_days`` days late.

    Verbatim repeats count once. Rows equal in crash and version number are
    equal in every column, so distinct versions are distinct rows and only the
    four columns needed are shuffled.
    """
    versions = crashes.select("CRASH_ID", "RPT_SEQ_NBR", "CRASH_DATE", "RPT_RECEIVED_TS").distinct()
    late = F.when(F.timestamp_diff("MICROSECOND", F.col("CRASH_DATE"), F.col("RPT_RECEIVED_TS"))
                  > F.lit(late_days * 86_400_000_000), 1).otherwise(0)
    out = versions.groupBy(month_start("CRASH_DATE").alias("crash_month")).agg(
        F.count(F.lit(1)).alias("versions"), F.sum(late).cast("bigint").alias("late_versions"))
    return out.withColumn("late_share", F.col("late_versions") / F.col("versions"))


LATE_REPORT_SHARE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', CRASH_DATE) AS DATE) AS crash_month, count(*) AS versions,
       CAST(sum(CASE WHEN RPT_RECEIVED_TS > CRASH_DATE + INTERVAL 30 DAY THEN 1 ELSE 0 END) AS BIGINT)
         AS late_versions,
       sum(CASE WHEN RPT_RECEIVED_TS > CRASH_DATE + INTERVAL 30 DAY THEN 1 ELSE 0 END) / count(*)
         AS late_share
FROM (SELECT DISTINCT * FROM crashes) GROUP BY 1
"""


def drivers(persons: DataFrame) -> DataFrame:
    """Person rows of drivers (car or motorcycle)."""
    return persons.where(F.col("PRSN_TYPE_ID").isin(list(DRIVER_TYPES)))


def unlicensed_driver_share_by_county(persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """Share of drivers recorded as unlicensed, per county of the crash."""
    per_crash = (drivers(persons).where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID")
                 .agg(F.count(F.lit(1)).alias("__d"),
                      F.sum(F.when(F.col("DRVR_LIC_CLS_ID") == "UNLICENSED", 1).otherwise(0))
                      .alias("__u")))
    county = latest_versions(crashes, cols=["RPT_CNTY_ID"])
    joined = per_crash.join(county, "CRASH_ID", "inner")
    out = joined.groupBy("RPT_CNTY_ID").agg(F.sum("__d").cast("bigint").alias("driver_count"),
                                            F.sum("__u").cast("bigint").alias("unlicensed_count"))
    return out.withColumn("unlicensed_share", F.col("unlicensed_count") / F.col("driver_count"))


UNLICENSED_DRIVER_SHARE_BY_COUNTY_SQL = f"""
SELECT c.RPT_CNTY_ID, count(*) AS driver_count,
       CAST(sum(CASE WHEN p.DRVR_LIC_CLS_ID = 'UNLICENSED' THEN 1 ELSE 0 END) AS BIGINT) AS unlicensed_count,
       sum(CASE WHEN p.DRVR_LIC_CLS_ID = 'UNLICENSED' THEN 1 ELSE 0 END) / count(*) AS unlicensed_share
FROM persons p JOIN ({LATEST_CRASHES_SQL}) c ON p.CRASH_ID = c.CRASH_ID
WHERE p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
GROUP BY 1
"""


def crash_severity_reconciliation(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Cross-tab of each crash's reported severity against its persons' worst injury."""
    worst = (persons.where(F.col("CRASH_ID").isNotNull())
             .groupBy("CRASH_ID").agg(F.max(severity_level("PRSN_INJRY_SEV_ID")).alias("__lvl")))
    cur = latest_versions(crashes, cols=["CRASH_SEV_ID"])
    joined = cur.join(worst, "CRASH_ID", "left")
    return (joined.groupBy("CRASH_SEV_ID", severity_label("__lvl").alias("worst_person_injury"))
            .agg(F.count(F.lit(1)).alias("crash_count")))


CRASH_SEVERITY_RECONCILIATION_SQL = f"""
WITH w AS (SELECT CRASH_ID, max(CASE PRSN_INJRY_SEV_ID WHEN 'NOT INJURED' THEN 1
             WHEN 'POSSIBLE INJURY' THEN 2 WHEN 'SUSPECTED MINOR INJURY' THEN 3
             WHEN 'SUSPECTED SERIOUS INJURY' THEN 4 WHEN 'KILLED' THEN 5 END) AS lvl
           FROM persons GROUP BY 1)
SELECT c.CRASH_SEV_ID,
       CASE w.lvl WHEN 1 THEN 'NOT INJURED' WHEN 2 THEN 'POSSIBLE INJURY'
         WHEN 3 THEN 'SUSPECTED MINOR INJURY' WHEN 4 THEN 'SUSPECTED SERIOUS INJURY'
         WHEN 5 THEN 'KILLED' END AS worst_person_injury,
       count(*) AS crash_count
FROM ({LATEST_CRASHES_SQL}) c LEFT JOIN w ON c.CRASH_ID = w.CRASH_ID
GROUP BY 1, 2
"""


def vehicle_repeat_history(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """VINs seen in two or more crashes, with their first and last crash time."""
    pairs = (units.where(F.col("VIN").isNotNull() & F.col("CRASH_ID").isNotNull())
             .select("VIN", "CRASH_ID").distinct())
    dates = latest_versions(crashes, cols=["CRASH_DATE"]).select("CRASH_ID", "CRASH_DATE")
    out = (pairs.join(dates, "CRASH_ID", "left").groupBy("VIN")
           .agg(F.count(F.lit(1)).alias("crash_count"),
                F.min("CRASH_DATE").alias("first_crash"), F.max("CRASH_DATE").alias("last_crash")))
    return out.where(F.col("crash_count") >= 2)


VEHICLE_REPEAT_HISTORY_SQL = f"""
SELECT u.VIN, count(*) AS crash_count, min(c.CRASH_DATE) AS first_crash, max(c.CRASH_DATE) AS last_crash
FROM (SELECT DISTINCT VIN, CRASH_ID FROM units WHERE VIN IS NOT NULL AND CRASH_ID IS NOT NULL) u
LEFT JOIN ({LATEST_CRASHES_SQL}) c ON u.CRASH_ID = c.CRASH_ID
GROUP BY 1 HAVING count(*) >= 2
"""


def units_per_crash_histogram(units: DataFrame) -> DataFrame:
    """How many crashes involve 1, 2, 3 ... distinct units."""
    per_crash = (units.where(F.col("CRASH_ID").isNotNull()).select("CRASH_ID", "UNIT_NBR")
                 .distinct().groupBy("CRASH_ID")
                 .agg(F.count(F.lit(1)).cast("int").alias("unit_count")))
    return per_crash.groupBy("unit_count").agg(F.count(F.lit(1)).alias("crash_count"))


UNITS_PER_CRASH_HISTOGRAM_SQL = """
SELECT CAST(n AS INT) AS unit_count, count(*) AS crash_count
FROM (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS n FROM units WHERE CRASH_ID IS NOT NULL GROUP BY 1)
GROUP BY 1
"""


def multi_vehicle_fatal_crashes(units: DataFrame, persons: DataFrame, vehicles: int = 3
                                ) -> DataFrame:
    """Crashes with ``vehicles`` or more motor vehicles and at least one death.

    Deaths are summed over distinct person rows. Only rows that can change the
    sum (a non-zero death count, in a crash with enough vehicles) enter the
    distinct, so the full person table is never deduplicated.
    """
    vcount = (units.where((F.col("UNIT_DESC_ID") == "MOTOR VEHICLE") & F.col("CRASH_ID").isNotNull())
              .select("CRASH_ID", "UNIT_NBR").distinct().groupBy("CRASH_ID")
              .agg(F.count(F.lit(1)).cast("int").alias("vehicle_count"))
              .where(F.col("vehicle_count") >= vehicles))
    deaths = (persons.where(F.col("CRASH_ID").isNotNull() & (F.col("DEATH_CNT") != 0))
              .join(vcount.select("CRASH_ID"), "CRASH_ID", "left_semi").distinct()
              .groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").cast("bigint").alias("death_count")))
    return vcount.join(deaths, "CRASH_ID", "inner").where(F.col("death_count") >= 1)


MULTI_VEHICLE_FATAL_CRASHES_SQL = """
WITH v AS (SELECT CRASH_ID, CAST(count(DISTINCT UNIT_NBR) AS INT) AS vehicle_count FROM units
           WHERE UNIT_DESC_ID = 'MOTOR VEHICLE' AND CRASH_ID IS NOT NULL GROUP BY 1),
     d AS (SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS death_count
           FROM (SELECT DISTINCT * FROM persons) WHERE CRASH_ID IS NOT NULL GROUP BY 1)
SELECT v.CRASH_ID, v.vehicle_count, d.death_count FROM v JOIN d ON v.CRASH_ID = d.CRASH_ID
WHERE v.vehicle_count >= 3 AND d.death_count >= 1
"""


def _motorcycle_keys(units: DataFrame) -> DataFrame:
    return units.where(contains("VEH_BODY_STYL_ID", "MOTORCYCLE") & F.col("CRASH_ID").isNotNull())


def motorcycle_helmet_injury(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Injury outcomes of persons on motorcycles by helmet use, with shares per helmet group."""
    u = _motorcycle_keys(units).groupBy(*KEY).agg(F.count(F.lit(1)).alias("__u"))
    p = (persons.where(F.col("CRASH_ID").isNotNull())
         .groupBy(*KEY, "PRSN_HELMET_ID", "PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("__p")))
    counts = (p.join(u, KEY, "inner").groupBy("PRSN_HELMET_ID", "PRSN_INJRY_SEV_ID")
              .agg(F.sum(F.col("__u") * F.col("__p")).alias("person_count")))
    w = Window.partitionBy("PRSN_HELMET_ID")
    return counts.withColumn("share", F.col("person_count") / F.sum("person_count").over(w))


MOTORCYCLE_HELMET_INJURY_SQL = """
SELECT PRSN_HELMET_ID, PRSN_INJRY_SEV_ID, count(*) AS person_count,
       count(*) / sum(count(*)) OVER (PARTITION BY PRSN_HELMET_ID) AS share
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'
GROUP BY 1, 2
"""


def motorcycle_endorsement_gap(units: DataFrame, endorsements: DataFrame) -> DataFrame:
    """Per motorcycle body style, units and those whose driver has a motorcycle endorsement."""
    bikes = _motorcycle_keys(units).select(*KEY, "VEH_BODY_STYL_ID").distinct()
    endorsed = (endorsements.where(F.col("DRVR_LIC_ENDORS_ID") == "MOTORCYCLE")
                .select(*KEY).distinct().withColumn("__e", F.lit(1)))
    joined = bikes.join(endorsed, KEY, "left")
    return joined.groupBy("VEH_BODY_STYL_ID").agg(
        F.count(F.lit(1)).alias("unit_count"), F.count("__e").alias("endorsed_units"))


MOTORCYCLE_ENDORSEMENT_GAP_SQL = """
WITH b AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units
           WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%' AND CRASH_ID IS NOT NULL),
     e AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM endorsements WHERE DRVR_LIC_ENDORS_ID = 'MOTORCYCLE')
SELECT b.VEH_BODY_STYL_ID, count(*) AS unit_count, count(e.CRASH_ID) AS endorsed_units
FROM b LEFT JOIN e ON b.CRASH_ID = e.CRASH_ID AND b.UNIT_NBR = e.UNIT_NBR
GROUP BY 1
"""

# Injury severity labels and the column names of the wide table.
SEVERITY_COLUMNS = (("NOT_INJURED", "NOT INJURED"), ("POSSIBLE_INJURY", "POSSIBLE INJURY"),
                    ("MINOR_INJURY", "SUSPECTED MINOR INJURY"),
                    ("SERIOUS_INJURY", "SUSPECTED SERIOUS INJURY"), ("KILLED", "KILLED"),
                    ("UNKNOWN", "UNKNOWN"))


def injury_severity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Wide table of person injury severity counts per vehicle body style."""
    u = (units.where(F.col("CRASH_ID").isNotNull())
         .groupBy(*KEY, "VEH_BODY_STYL_ID").agg(F.count(F.lit(1)).alias("__u")))
    p = (persons.where(F.col("CRASH_ID").isNotNull())
         .groupBy(*KEY, "PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("__p")))
    joined = u.join(p, KEY, "inner").withColumn("__n", F.col("__u") * F.col("__p"))
    aggs = [F.sum(F.when(F.col("PRSN_INJRY_SEV_ID") == label, F.col("__n")).otherwise(0))
            .cast("bigint").alias(name) for name, label in SEVERITY_COLUMNS]
    return joined.groupBy("VEH_BODY_STYL_ID").agg(*aggs)


INJURY_SEVERITY_BY_BODY_STYLE_SQL = """
SELECT u.VEH_BODY_STYL_ID,
  CAST(sum(CASE WHEN PRSN_INJRY_SEV_ID = 'NOT INJURED' THEN 1 ELSE 0 END) AS BIGINT) AS NOT_INJURED,
  CAST(sum(CASE WHEN PRSN_INJRY_SEV_ID = 'POSSIBLE INJURY' THEN 1 ELSE 0 END) AS BIGINT) AS POSSIBLE_INJURY,
  CAST(sum(CASE WHEN PRSN_INJRY_SEV_ID = 'SUSPECTED MINOR INJURY' THEN 1 ELSE 0 END) AS BIGINT) AS MINOR_INJURY,
  CAST(sum(CASE WHEN PRSN_INJRY_SEV_ID = 'SUSPECTED SERIOUS INJURY' THEN 1 ELSE 0 END) AS BIGINT) AS SERIOUS_INJURY,
  CAST(sum(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END) AS BIGINT) AS KILLED,
  CAST(sum(CASE WHEN PRSN_INJRY_SEV_ID = 'UNKNOWN' THEN 1 ELSE 0 END) AS BIGINT) AS UNKNOWN
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
GROUP BY 1
"""


def contributing_factor_top10(units: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent contributing factors across both factor columns, top ``k`` ranks."""
    factors = units.select(F.explode(F.array("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"))
                           .alias("factor"))
    real = factors.where(F.col("factor").isNotNull() & ~F.col("factor").isin("NONE", "NA"))
    return top_ranks(count_by(real, "factor", "factor_count"), "factor_count", k, "factor_rank")


CONTRIBUTING_FACTOR_TOP10_SQL = """
SELECT * FROM (
  SELECT factor, count(*) AS factor_count,
         CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INT) AS factor_rank
  FROM (SELECT CONTRIB_FACTR_1_ID AS factor FROM units UNION ALL
        SELECT CONTRIB_FACTR_2_ID FROM units)
  WHERE factor IS NOT NULL AND factor NOT IN ('NONE', 'NA') GROUP BY 1)
WHERE factor_rank <= 10
"""


def top_makes_per_plate_state(units: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most common real makes within each plate state, ties kept."""
    real = units.where((F.col("VEH_LIC_STATE_ID") != "NA")
                       & F.col("VEH_MAKE_ID").isNotNull()
                       & ~F.col("VEH_MAKE_ID").isin(list(MAKE_PLACEHOLDERS)))
    counts = count_by(real, ["VEH_LIC_STATE_ID", "VEH_MAKE_ID"], "unit_count")
    return top_ranks_within(counts, "VEH_LIC_STATE_ID", "unit_count", k, "make_rank")


TOP_MAKES_PER_PLATE_STATE_SQL = """
SELECT * FROM (
  SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, count(*) AS unit_count,
         CAST(dense_rank() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY count(*) DESC) AS INT) AS make_rank
  FROM units WHERE VEH_LIC_STATE_ID <> 'NA'
    AND VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN', 'OTHER (EXPLAIN IN NARRATIVE)')
  GROUP BY 1, 2)
WHERE make_rank <= 3
"""


def casualty_rollup_state_make(units: DataFrame) -> DataFrame:
    """Injuries and deaths by plate state and make, with state subtotals and a grand total.

    ``grouping_level`` is 0 for a (state, make) pair, 1 for a state subtotal
    and 2 for the grand total, so a NULL state or make in the data is never
    mistaken for a subtotal.
    """
    out = units.rollup("VEH_LIC_STATE_ID", "VEH_MAKE_ID").agg(
        (F.grouping("VEH_LIC_STATE_ID") + F.grouping("VEH_MAKE_ID")).cast("int")
        .alias("grouping_level"),
        F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).cast("bigint").alias("injuries"),
        F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("bigint").alias("deaths"))
    return out.select("grouping_level", "VEH_LIC_STATE_ID", "VEH_MAKE_ID", "injuries", "deaths")


CASUALTY_ROLLUP_STATE_MAKE_SQL = """
SELECT CAST(grouping(VEH_LIC_STATE_ID) + grouping(VEH_MAKE_ID) AS INT) AS grouping_level,
       VEH_LIC_STATE_ID, VEH_MAKE_ID,
       CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM units GROUP BY ROLLUP (VEH_LIC_STATE_ID, VEH_MAKE_ID)
"""


def alcohol_positive_rate_by_age(persons: DataFrame) -> DataFrame:
    """Share of alcohol-tested drivers testing positive, per ten-year age band.

    Only the exact labels ``Positive`` and ``Negative`` count as tested; ages
    below 10 and unknown ages are left out. Repeated rows count each time.
    """
    tested = drivers(persons).where(F.col("PRSN_ALC_RSLT_ID").isin("Positive", "Negative")
                                    & (F.col("PRSN_AGE") >= 10))
    out = tested.groupBy((F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int").alias("age_band")).agg(
        F.count(F.lit(1)).alias("tested"),
        F.sum(F.when(F.col("PRSN_ALC_RSLT_ID") == "Positive", 1).otherwise(0)).cast("bigint")
        .alias("positive"))
    return out.withColumn("positive_rate", F.col("positive") / F.col("tested"))


ALCOHOL_POSITIVE_RATE_BY_AGE_SQL = """
SELECT CAST(floor(PRSN_AGE / 10) * 10 AS INT) AS age_band, count(*) AS tested,
       CAST(sum(CASE WHEN PRSN_ALC_RSLT_ID = 'Positive' THEN 1 ELSE 0 END) AS BIGINT) AS positive,
       sum(CASE WHEN PRSN_ALC_RSLT_ID = 'Positive' THEN 1 ELSE 0 END) / count(*) AS positive_rate
FROM persons
WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
  AND PRSN_ALC_RSLT_ID IN ('Positive', 'Negative') AND PRSN_AGE >= 10
GROUP BY 1
"""


def driver_zip_quarter_trend(persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """Crashes per driver postal code and calendar quarter, with the change on the quarter before.

    A crash counts once per postal code of its drivers; its date is that of
    its current version. ``previous_count`` is the count of the calendar
    quarter just before (0 when that quarter had none). A code that falls to no
    crash has a row for that quarter too, unless the quarter has none at all.
    """
    zips = (drivers(persons).where(F.col("DRVR_ZIP").isNotNull() & F.col("CRASH_ID").isNotNull())
            .select("DRVR_ZIP", "CRASH_ID").distinct())
    dates = latest_versions(crashes, cols=["CRASH_DATE"]).select(
        "CRASH_ID", F.trunc(F.to_date("CRASH_DATE"), "quarter").alias("quarter_start"))
    counts = (zips.join(dates, "CRASH_ID").groupBy("DRVR_ZIP", "quarter_start")
              .agg(F.count(F.lit(1)).alias("crash_count")))
    following = counts.select("DRVR_ZIP", F.add_months("quarter_start", 3).alias("quarter_start"),
                              F.lit(0).cast("bigint").alias("crash_count"),
                              F.col("crash_count").alias("previous_count"))
    return (counts.withColumn("previous_count", F.lit(0).cast("bigint")).unionByName(following)
            .groupBy("DRVR_ZIP", "quarter_start")
            .agg(F.sum("crash_count").alias("crash_count"),
                 F.sum("previous_count").alias("previous_count"))
            .join(dates.select("quarter_start").distinct(), "quarter_start", "left_semi")
            .select("DRVR_ZIP", "quarter_start", "crash_count", "previous_count",
                    (F.col("crash_count") - F.col("previous_count")).alias("change")))


DRIVER_ZIP_QUARTER_TREND_SQL = f"""
WITH z AS (SELECT DISTINCT DRVR_ZIP, CRASH_ID FROM persons
           WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
             AND DRVR_ZIP IS NOT NULL AND CRASH_ID IS NOT NULL),
     q AS (SELECT z.DRVR_ZIP, CAST(date_trunc('quarter', c.CRASH_DATE) AS DATE) AS quarter_start,
                  count(*) AS crash_count
           FROM z JOIN ({LATEST_CRASHES_SQL}) c ON z.CRASH_ID = c.CRASH_ID GROUP BY 1, 2),
     k AS (SELECT DRVR_ZIP, quarter_start FROM q
           UNION SELECT DRVR_ZIP, CAST(quarter_start + INTERVAL 3 MONTH AS DATE) FROM q)
SELECT k.DRVR_ZIP, k.quarter_start, coalesce(a.crash_count, 0) AS crash_count,
       coalesce(b.crash_count, 0) AS previous_count,
       coalesce(a.crash_count, 0) - coalesce(b.crash_count, 0) AS change
FROM k LEFT JOIN q a ON k.DRVR_ZIP = a.DRVR_ZIP AND k.quarter_start = a.quarter_start
       LEFT JOIN q b ON k.DRVR_ZIP = b.DRVR_ZIP
                    AND b.quarter_start = CAST(k.quarter_start - INTERVAL 3 MONTH AS DATE)
WHERE k.quarter_start IN (SELECT CAST(date_trunc('quarter', CRASH_DATE) AS DATE)
                          FROM ({LATEST_CRASHES_SQL}))
"""


# Restriction texts that record no restriction.
NO_RESTRICTION = ("NONE", "NA", "UNKNOWN")


def licence_restriction_outcomes(restrictions: DataFrame, persons: DataFrame,
                                 crashes: DataFrame) -> DataFrame:
    """Per driver licence restriction: units, crashes, fatal crashes, alcohol-positive drivers.

    A unit is a distinct (CRASH_ID, UNIT_NBR) carrying the restriction; a
    crash is fatal when its current version says so; a unit's driver is its
    person 1, and counts when that person's alcohol result is exactly
    ``Positive`` (for example an ignition-interlock restriction on a driver
    who tested positive).
    """
    keys = (restrictions.where(F.col("CRASH_ID").isNotNull() & F.col("DRVR_LIC_RESTRIC_ID").isNotNull()
                               & ~F.col("DRVR_LIC_RESTRIC_ID").isin(list(NO_RESTRICTION)))
            .select(*KEY, "DRVR_LIC_RESTRIC_ID").distinct())
    fatal = (latest_versions(crashes, cols=["CRASH_SEV_ID"])
             .select("CRASH_ID", (F.col("CRASH_SEV_ID") == FATAL_SEVERITY).alias("__fatal")))
    positive = (persons.where((F.col("PRSN_NBR") == 1) & (F.col("PRSN_ALC_RSLT_ID") == "Positive"))
                .select(*KEY).distinct().withColumn("__positive", F.lit(True)))
    tagged = keys.join(fatal, "CRASH_ID", "left").join(positive, KEY, "left")
    return tagged.groupBy("DRVR_LIC_RESTRIC_ID").agg(
        F.count(F.lit(1)).alias("unit_count"),
        F.count_distinct("CRASH_ID").alias("crash_count"),
        F.count_distinct(F.when(F.col("__fatal"), F.col("CRASH_ID"))).alias("fatal_crash_count"),
        F.count("__positive").alias("alcohol_positive_units"))


LICENCE_RESTRICTION_OUTCOMES_SQL = f"""
WITH k AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID FROM restrictions
           WHERE CRASH_ID IS NOT NULL AND DRVR_LIC_RESTRIC_ID NOT IN ('NONE', 'NA', 'UNKNOWN')),
     f AS (SELECT CRASH_ID, CRASH_SEV_ID = 'K - FATAL INJURY' AS fatal FROM ({LATEST_CRASHES_SQL})),
     p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM persons
           WHERE PRSN_NBR = 1 AND PRSN_ALC_RSLT_ID = 'Positive')
SELECT k.DRVR_LIC_RESTRIC_ID, count(*) AS unit_count, count(DISTINCT k.CRASH_ID) AS crash_count,
       count(DISTINCT CASE WHEN f.fatal THEN k.CRASH_ID END) AS fatal_crash_count,
       count(p.CRASH_ID) AS alcohol_positive_units
FROM k LEFT JOIN f ON k.CRASH_ID = f.CRASH_ID
       LEFT JOIN p ON k.CRASH_ID = p.CRASH_ID AND k.UNIT_NBR = p.UNIT_NBR
GROUP BY 1
"""


# Licence restrictions whose breach the records can show, and the evidence used:
# DAYTIME ONLY -- the crash happened in darkness (light condition DARK, LIGHTED or
# DARK, NOT LIGHTED); IGNITION INTERLOCK -- the unit's driver tested alcohol-positive.
DARK_LIGHT = ("DARK, LIGHTED", "DARK, NOT LIGHTED")
RESTRICTION_CHECKS = {"DAYTIME ONLY": "crash in darkness",
                      "IGNITION INTERLOCK": "driver tested alcohol-positive"}


def restriction_compliance_gap(restrictions: DataFrame, persons: DataFrame,
                               crashes: DataFrame) -> DataFrame:
    """Units whose crash record conflicts with the driver's licence restriction.

    For each restriction in ``RESTRICTION_CHECKS``: the distinct units
    carrying it, how many of them the crash record flags, and the share.
    """
    keys = (restrictions.where(F.col("CRASH_ID").isNotNull()
                               & F.col("DRVR_LIC_RESTRIC_ID").isin(list(RESTRICTION_CHECKS)))
            .select(*KEY, "DRVR_LIC_RESTRIC_ID").distinct())
    light = latest_versions(crashes, cols=["LIGHT_COND_ID"]).select("CRASH_ID", "LIGHT_COND_ID")
    positive = (persons.where((F.col("PRSN_NBR") == 1) & (F.col("PRSN_ALC_RSLT_ID") == "Positive"))
                .select(*KEY).distinct().withColumn("__positive", F.lit(True)))
    tagged = keys.join(light, "CRASH_ID", "left").join(positive, KEY, "left")
    flag = (F.when(F.col("DRVR_LIC_RESTRIC_ID") == "DAYTIME ONLY",
                   F.coalesce(F.col("LIGHT_COND_ID").isin(list(DARK_LIGHT)), F.lit(False)))
            .otherwise(F.col("__positive").isNotNull()))
    check = F.when(F.col("DRVR_LIC_RESTRIC_ID") == "DAYTIME ONLY",
                   F.lit(RESTRICTION_CHECKS["DAYTIME ONLY"])).otherwise(
        F.lit(RESTRICTION_CHECKS["IGNITION INTERLOCK"]))
    out = tagged.groupBy("DRVR_LIC_RESTRIC_ID", check.alias("check")).agg(
        F.count(F.lit(1)).alias("restricted_units"),
        F.sum(flag.cast("long")).alias("flagged_units"))
    return out.withColumn("flagged_share", F.col("flagged_units") / F.col("restricted_units"))


RESTRICTION_COMPLIANCE_GAP_SQL = f"""
WITH k AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID FROM restrictions
           WHERE CRASH_ID IS NOT NULL AND DRVR_LIC_RESTRIC_ID IN ('DAYTIME ONLY', 'IGNITION INTERLOCK')),
     l AS (SELECT CRASH_ID, LIGHT_COND_ID FROM ({LATEST_CRASHES_SQL})),
     p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM persons
           WHERE PRSN_NBR = 1 AND PRSN_ALC_RSLT_ID = 'Positive'),
     t AS (SELECT k.DRVR_LIC_RESTRIC_ID,
                  CASE WHEN k.DRVR_LIC_RESTRIC_ID = 'DAYTIME ONLY'
                       THEN coalesce(l.LIGHT_COND_ID IN ('DARK, LIGHTED', 'DARK, NOT LIGHTED'), false)
                       ELSE p.CRASH_ID IS NOT NULL END AS flag
           FROM k LEFT JOIN l ON k.CRASH_ID = l.CRASH_ID
                  LEFT JOIN p ON k.CRASH_ID = p.CRASH_ID AND k.UNIT_NBR = p.UNIT_NBR)
SELECT DRVR_LIC_RESTRIC_ID,
       CASE WHEN DRVR_LIC_RESTRIC_ID = 'DAYTIME ONLY' THEN 'crash in darkness'
            ELSE 'driver tested alcohol-positive' END AS "check",
       count(*) AS restricted_units, CAST(sum(CASE WHEN flag THEN 1 ELSE 0 END) AS BIGINT) AS flagged_units,
       sum(CASE WHEN flag THEN 1 ELSE 0 END) / count(*) AS flagged_share
FROM t GROUP BY 1, 2
"""


def seasonal_county_fatality_index(crashes: DataFrame) -> DataFrame:
    """Fatal crashes per county and month of year against the county's monthly mean.

    Each crash is taken in its current version. ``month_of_year`` is 1 to 12;
    ``fatality_index`` is the month's fatal crashes divided by the county's
    fatal crashes per month of year (its total over 12), NULL for a county
    without fatal crashes. One row per county and month of year with a crash.
    """
    cur = latest_versions(crashes, cols=["RPT_CNTY_ID", "CRASH_DATE", "CRASH_SEV_ID"])
    monthly = (cur.groupBy("RPT_CNTY_ID", F.month("CRASH_DATE").alias("month_of_year"))
               .agg(F.count(F.lit(1)).alias("crash_count"),
                    F.sum(_is_fatal()).cast("bigint").alias("fatal_count")))
    w = Window.partitionBy("RPT_CNTY_ID")
    mean = F.sum("fatal_count").over(w) / F.lit(12.0)
    return monthly.withColumn("fatality_index",
                              F.when(mean > 0, F.col("fatal_count") / mean))


SEASONAL_COUNTY_FATALITY_INDEX_SQL = f"""
WITH m AS (SELECT RPT_CNTY_ID, CAST(month(CRASH_DATE) AS INT) AS month_of_year, count(*) AS crash_count,
                  CAST(sum(CASE WHEN CRASH_SEV_ID = 'K - FATAL INJURY' THEN 1 ELSE 0 END) AS BIGINT) AS fatal_count
           FROM ({LATEST_CRASHES_SQL}) GROUP BY 1, 2)
SELECT *, CASE WHEN sum(fatal_count) OVER (PARTITION BY RPT_CNTY_ID) > 0
               THEN fatal_count / (sum(fatal_count) OVER (PARTITION BY RPT_CNTY_ID) / 12.0) END
          AS fatality_index
FROM m
"""


# Body-style text that needs a licence endorsement, and that endorsement.
ENDORSEMENT_RULES = (("SCHOOL BUS", "SCHOOL BUS"), ("MOTORCYCLE", "MOTORCYCLE"))


def endorsement_vehicle_mismatch(units: DataFrame, endorsements: DataFrame) -> DataFrame:
    """Units whose vehicle needs a licence endorsement that the driver's records lack.

    A unit (distinct CRASH_ID, UNIT_NBR and body style) needs an endorsement
    when its body style contains a text of ``ENDORSEMENT_RULES``
    (case-sensitive); it lacks it when no endorsements row of the unit holds
    exactly that endorsement. One row per body style and required endorsement.
    """
    rule = None
    for text, endorsement in ENDORSEMENT_RULES:
        term = F.when(F.col("VEH_BODY_STYL_ID").contains(text), F.lit(endorsement))
        rule = term if rule is None else rule.when(F.col("VEH_BODY_STYL_ID").contains(text),
                                                   F.lit(endorsement))
    needing = (units.where(F.col("CRASH_ID").isNotNull())
               .select(*KEY, "VEH_BODY_STYL_ID", rule.alias("required_endorsement"))
               .where(F.col("required_endorsement").isNotNull()).distinct())
    held = (endorsements.where(F.col("DRVR_LIC_ENDORS_ID").isin([e for _, e in ENDORSEMENT_RULES]))
            .select(*KEY, F.col("DRVR_LIC_ENDORS_ID").alias("required_endorsement")).distinct()
            .withColumn("__held", F.lit(True)))
    tagged = needing.join(held, [*KEY, "required_endorsement"], "left")
    out = tagged.groupBy("VEH_BODY_STYL_ID", "required_endorsement").agg(
        F.count(F.lit(1)).alias("unit_count"),
        F.sum(F.col("__held").isNull().cast("long")).alias("lacking_units"))
    return out.withColumn("lacking_share", F.col("lacking_units") / F.col("unit_count"))


ENDORSEMENT_VEHICLE_MISMATCH_SQL = """
WITH n AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID,
                  CASE WHEN VEH_BODY_STYL_ID LIKE '%SCHOOL BUS%' THEN 'SCHOOL BUS'
                       WHEN VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%' THEN 'MOTORCYCLE' END AS required_endorsement
           FROM units WHERE CRASH_ID IS NOT NULL),
     h AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID FROM endorsements
           WHERE DRVR_LIC_ENDORS_ID IN ('SCHOOL BUS', 'MOTORCYCLE'))
SELECT n.VEH_BODY_STYL_ID, n.required_endorsement, count(*) AS unit_count,
       CAST(sum(CASE WHEN h.CRASH_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS lacking_units,
       sum(CASE WHEN h.CRASH_ID IS NULL THEN 1 ELSE 0 END) / count(*) AS lacking_share
FROM n LEFT JOIN h ON n.CRASH_ID = h.CRASH_ID AND n.UNIT_NBR = h.UNIT_NBR
                   AND n.required_endorsement = h.DRVR_LIC_ENDORS_ID
WHERE n.required_endorsement IS NOT NULL
GROUP BY 1, 2
"""


def repeat_speeding_vins(units: DataFrame, charges: DataFrame, crashes: DataFrame) -> DataFrame:
    """Vehicles (by VIN) with a speeding charge in two or more crashes.

    A crash counts for a VIN when a units row of the crash carries the VIN
    and a charge on the same unit key contains ``SPEED`` (case-sensitive).
    First and last crash times come from each crash's current version.
    """
    speeding = (charges.where(contains("CHARGE", "SPEED") & F.col("CRASH_ID").isNotNull())
                .select(*KEY).distinct())
    pairs = (units.where(F.col("VIN").isNotNull() & F.col("CRASH_ID").isNotNull())
             .select(*KEY, "VIN").join(speeding, KEY, "left_semi")
             .select("VIN", "CRASH_ID").distinct())
    dates = latest_versions(crashes, cols=["CRASH_DATE"]).select("CRASH_ID", "CRASH_DATE")
    out = (pairs.join(dates, "CRASH_ID", "left").groupBy("VIN")
           .agg(F.count(F.lit(1)).alias("crash_count"),
                F.min("CRASH_DATE").alias("first_crash"), F.max("CRASH_DATE").alias("last_crash")))
    return out.where(F.col("crash_count") >= 2)


REPEAT_SPEEDING_VINS_SQL = f"""
WITH s AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges
           WHERE CHARGE LIKE '%SPEED%' AND CRASH_ID IS NOT NULL),
     v AS (SELECT DISTINCT u.VIN, u.CRASH_ID FROM units u
           JOIN s ON u.CRASH_ID = s.CRASH_ID AND u.UNIT_NBR = s.UNIT_NBR WHERE u.VIN IS NOT NULL)
SELECT v.VIN, count(*) AS crash_count, min(c.CRASH_DATE) AS first_crash, max(c.CRASH_DATE) AS last_crash
FROM v LEFT JOIN ({LATEST_CRASHES_SQL}) c ON v.CRASH_ID = c.CRASH_ID
GROUP BY 1 HAVING count(*) >= 2
"""


def county_severity_mix_shift(crashes: DataFrame) -> DataFrame:
    """Per county and crash year, each severity class's share of crashes and the year before's.

    Crashes are taken in their current versions. ``share`` is the class's
    crashes over the county's crashes that year; ``previous_share`` is the
    same for the calendar year before (0 when the county had crashes then
    but none of this class, NULL when it had no crashes then). A class that
    falls to none has a row too, if the county had any crash that year.
    """
    cur = latest_versions(crashes, cols=["RPT_CNTY_ID", "CRASH_DATE", "CRASH_SEV_ID"])
    counts = (cur.groupBy("RPT_CNTY_ID", F.year("CRASH_DATE").alias("crash_year"), "CRASH_SEV_ID")
              .agg(F.count(F.lit(1)).alias("crash_count")))
    following = counts.select("RPT_CNTY_ID", (F.col("crash_year") + 1).alias("crash_year"),
                              "CRASH_SEV_ID", F.lit(0).cast("bigint").alias("crash_count"),
                              F.col("crash_count").alias("before"))
    both = (counts.withColumn("before", F.lit(0).cast("bigint")).unionByName(following)
            .groupBy("RPT_CNTY_ID", "crash_year", "CRASH_SEV_ID")
            .agg(F.sum("crash_count").alias("crash_count"), F.sum("before").alias("before")))
    county = Window.partitionBy("RPT_CNTY_ID", "crash_year")
    totals = (both.withColumn("total", F.sum("crash_count").over(county))
              .withColumn("total_before", F.nullif(F.sum("before").over(county), F.lit(0))))
    return totals.where("total > 0").select(
        "RPT_CNTY_ID", "crash_year", "CRASH_SEV_ID", "crash_count",
        (F.col("crash_count") / F.col("total")).alias("share"),
        (F.col("before") / F.col("total_before")).alias("previous_share"))


COUNTY_SEVERITY_MIX_SHIFT_SQL = f"""
WITH c AS (SELECT RPT_CNTY_ID, CAST(year(CRASH_DATE) AS INT) AS crash_year, CRASH_SEV_ID, count(*) AS n
           FROM ({LATEST_CRASHES_SQL}) GROUP BY 1, 2, 3),
     t AS (SELECT RPT_CNTY_ID, crash_year, sum(n) AS total FROM c GROUP BY 1, 2),
     k AS (SELECT RPT_CNTY_ID, crash_year, CRASH_SEV_ID FROM c
           UNION SELECT RPT_CNTY_ID, crash_year + 1, CRASH_SEV_ID FROM c)
SELECT k.RPT_CNTY_ID, k.crash_year, k.CRASH_SEV_ID, coalesce(c.n, 0) AS crash_count,
       coalesce(c.n, 0) / t.total AS share, CASE WHEN pt.total > 0 THEN coalesce(p.n, 0) / pt.total END
         AS previous_share
FROM k JOIN t ON k.RPT_CNTY_ID IS NOT DISTINCT FROM t.RPT_CNTY_ID AND k.crash_year = t.crash_year
  LEFT JOIN c ON k.RPT_CNTY_ID IS NOT DISTINCT FROM c.RPT_CNTY_ID AND k.crash_year = c.crash_year
             AND k.CRASH_SEV_ID IS NOT DISTINCT FROM c.CRASH_SEV_ID
  LEFT JOIN t pt ON k.RPT_CNTY_ID IS NOT DISTINCT FROM pt.RPT_CNTY_ID AND k.crash_year = pt.crash_year + 1
  LEFT JOIN c p ON k.RPT_CNTY_ID IS NOT DISTINCT FROM p.RPT_CNTY_ID AND k.crash_year = p.crash_year + 1
               AND k.CRASH_SEV_ID IS NOT DISTINCT FROM p.CRASH_SEV_ID
"""
