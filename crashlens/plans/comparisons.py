"""Comparisons that allow for what a plain count hides: who is on the road, and reports still due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.calendar import month_start
from crashlens.operators.versions import latest_versions

#: Persons equal in these have the same risk of death wherever they crash.
ALIKE = ("PRSN_TYPE_ID", "age_band", "speed_limit")
#: Standard errors on either side of a 95% interval.
Z95 = 1.96


def _death_limit(deaths: Column, z: float) -> Column:
    """Byar's approximation to a limit of the mean of a Poisson count of one or more."""
    return deaths * F.pow(1 - 1 / (9 * deaths) + z / (3 * F.sqrt(deaths)), 3)


def county_death_ratio(persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """Deaths per county against those expected from person types, ages and speed limits.

    A ratio of 1.5 says that half as many persons again died as would have if
    persons alike had died at the rate of the whole state. Persons are counted
    per county and kind first, so only these counts are compared across
    counties. Repeated person rows count once; persons whose injury is not
    known, or whose crash has no report, are left out.
    """
    places = latest_versions(crashes, cols=["RPT_CNTY_ID", "CRASH_SPEED_LIMIT"])
    # Placed by crash first, repeated rows are found and joined in one shuffle.
    known = (persons.where((F.col("PRSN_INJRY_SEV_ID") != "UNKNOWN") & F.col("CRASH_ID").isNotNull())
             .repartition("CRASH_ID").distinct())
    kinds = (known.join(places, "CRASH_ID")
             .groupBy("RPT_CNTY_ID", "PRSN_TYPE_ID", F.floor(F.col("PRSN_AGE") / 10).alias("age_band"),
                      F.when(F.col("CRASH_SPEED_LIMIT") >= 0, F.col("CRASH_SPEED_LIMIT"))
                      .alias("speed_limit"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed")))
    everywhere = Window.partitionBy(*ALIKE)
    risk = F.sum("killed").over(everywhere) / F.sum("n").over(everywhere)
    counties = (kinds.withColumn("expected", F.col("n") * risk).groupBy("RPT_CNTY_ID")
                .agg(F.sum("n").alias("person_count"), F.sum("killed").alias("deaths"),
                     F.sum("expected").alias("expected_deaths")))
    deaths, expected = F.col("deaths"), F.nullif(F.col("expected_deaths"), F.lit(0.0))
    low = F.when(deaths > 0, _death_limit(F.greatest(deaths, F.lit(1)), -Z95)).otherwise(F.lit(0.0))
    return counties.select("*", (deaths / expected).alias("death_ratio"),
                           (low / expected).alias("ci_low"),
                           (_death_limit(deaths + 1, Z95) / expected).alias("ci_high"))


COUNTY_DEATH_RATIO_SQL = """
WITH cur AS (SELECT CRASH_ID, RPT_CNTY_ID, CRASH_SPEED_LIMIT FROM crashes QUALIFY row_number() OVER (
               PARTITION BY CRASH_ID ORDER BY RPT_SEQ_NBR DESC) = 1),
     p AS (SELECT RPT_CNTY_ID, CAST(PRSN_INJRY_SEV_ID = 'KILLED' AS INT) AS k, PRSN_TYPE_ID,
                  floor(PRSN_AGE / 10) AS band,
                  CASE WHEN CRASH_SPEED_LIMIT >= 0 THEN CRASH_SPEED_LIMIT END AS lim
           FROM (SELECT DISTINCT * FROM persons
                 WHERE PRSN_INJRY_SEV_ID IS NOT NULL AND PRSN_INJRY_SEV_ID <> 'UNKNOWN')
                JOIN cur USING (CRASH_ID)),
     r AS (SELECT RPT_CNTY_ID, k, avg(k) OVER (PARTITION BY PRSN_TYPE_ID, band, lim) AS risk FROM p),
     g AS (SELECT RPT_CNTY_ID, count(*) AS n, CAST(sum(k) AS BIGINT) AS o, sum(risk) AS e
           FROM r GROUP BY 1)
SELECT RPT_CNTY_ID, n AS person_count, o AS deaths, e AS expected_deaths,
       CASE WHEN e > 0 THEN o / e END AS death_ratio,
       CASE WHEN e > 0 THEN CASE WHEN o = 0 THEN 0.0
         ELSE o * pow(1 - 1 / (9 * o) - 1.96 / (3 * sqrt(o)), 3) / e END END AS ci_low,
       CASE WHEN e > 0 THEN
         (o + 1) * pow(1 - 1 / (9 * (o + 1)) + 1.96 / (3 * sqrt(o + 1)), 3) / e END AS ci_high
FROM g
"""


def _month_number(moment: Column) -> Column:
    return F.year(moment) * 12 + F.month(moment)


def crash_count_nowcast(crashes: DataFrame, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Crashes per month as reported before ``cutoff``, and as expected once late reports are in.

    Older months show by how much a month's count grows from each month of
    delay to the next; a recent month is still to grow by all steps beyond its
    own age (the chain-ladder method). Only counts per month and delay, a few for
    each month of the calendar, are put in order.
    """
    end = F.lit(cutoff).cast("timestamp_ntz")
    newest = _month_number(end - F.expr("INTERVAL '0.000001' SECOND"))
    known = (crashes.where((F.col("RPT_RECEIVED_TS") < end) & (F.col("CRASH_DATE") < end))
             .groupBy("CRASH_ID").agg(F.max(F.struct("RPT_SEQ_NBR", "CRASH_DATE")).alias("last"),
                                      F.min("RPT_RECEIVED_TS").alias("first_report")))
    happened = F.col("last.CRASH_DATE")
    delay = F.greatest(_month_number(F.col("first_report")) - _month_number(happened), F.lit(0))
    counts = known.groupBy(month_start(happened).alias("crash_month"),
                           (newest - _month_number(happened)).alias("age"),
                           delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    # A crash is in the sums that growth is measured on from its delay until its month's age.
    steps = (counts.select(F.inline(F.array(
        F.struct(F.col("delay").alias("step"), F.col("n").alias("joins"), F.col("n").alias("late")),
        F.struct(F.col("age").alias("step"), (-F.col("n")).alias("joins"),
                 F.lit(0).cast("bigint").alias("late")))))
        .groupBy("step").agg(F.sum("joins").alias("joins"), F.sum("late").alias("late")))
    before = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    base = F.col("base")
    growth = (steps.withColumn("base", F.sum("joins").over(before))
              .withColumn("growth", F.when(base > 0, (base + F.col("late")) / base).otherwise(1.0))
              .select(F.col("step").alias("age"),
                      F.coalesce(F.product("growth").over(later), F.lit(1.0)).alias("to_come")))
    months = counts.groupBy("crash_month", "age").agg(F.sum("n").alias("reported_count"))
    return months.join(growth, "age").select(
        "crash_month", "reported_count",
        (F.col("reported_count") * F.col("to_come")).alias("expected_count"))


CRASH_COUNT_NOWCAST_SQL = """
WITH seen AS (SELECT * FROM crashes WHERE RPT_RECEIVED_TS < TIMESTAMP '2024-01-01'
                                      AND CRASH_DATE < TIMESTAMP '2024-01-01'),
     c AS (SELECT CRASH_ID, date_trunc('month', arg_max(CRASH_DATE, RPT_SEQ_NBR)) AS m,
                  date_trunc('month', min(RPT_RECEIVED_TS)) AS r FROM seen GROUP BY 1),
     d AS (SELECT m, greatest(date_diff('month', m, r), 0) AS delay,
                  date_diff('month', m, TIMESTAMP '2023-12-01') AS age FROM c),
     g AS (SELECT k, CASE WHEN count(*) FILTER (delay <= k) = 0 THEN 1.0
                     ELSE count(*) FILTER (delay <= k + 1) / count(*) FILTER (delay <= k) END AS g
           FROM d JOIN (SELECT DISTINCT unnest(range(age + 1)) AS k FROM d) ON age > k GROUP BY 1)
SELECT CAST(m AS DATE) AS crash_month, count(*) AS reported_count,
       count(*) * coalesce((SELECT product(g) FROM g WHERE k >= age), 1.0) AS expected_count
FROM d GROUP BY m, age
"""
