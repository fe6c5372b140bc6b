"""Approximate summaries and samples of the crash tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.sketches import (
    approx_distinct_by, approx_quantiles_by, frequent_values, stratified_sample)


def approx_distinct_crashes_by_make(units: DataFrame) -> DataFrame:
    """Approximate distinct crashes per vehicle make (within 1% typical, exact below 200)."""
    return approx_distinct_by(units, ["VEH_MAKE_ID"], "CRASH_ID", "crash_estimate")


APPROX_DISTINCT_CRASHES_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, count(DISTINCT CRASH_ID) AS crash_estimate FROM units GROUP BY 1
"""


def approx_age_quantiles_by_person_type(persons: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of age per person type."""
    return approx_quantiles_by(persons, ["PRSN_TYPE_ID"], "PRSN_AGE",
                               {"age_p25": 0.25, "age_p50": 0.5, "age_p75": 0.75, "age_p90": 0.9})


APPROX_AGE_QUANTILES_BY_PERSON_TYPE_SQL = """
SELECT PRSN_TYPE_ID,
       CAST(quantile_disc(PRSN_AGE, 0.25) AS DOUBLE) AS age_p25,
       CAST(quantile_disc(PRSN_AGE, 0.5) AS DOUBLE) AS age_p50,
       CAST(quantile_disc(PRSN_AGE, 0.75) AS DOUBLE) AS age_p75,
       CAST(quantile_disc(PRSN_AGE, 0.9) AS DOUBLE) AS age_p90
FROM persons WHERE PRSN_AGE IS NOT NULL GROUP BY 1
"""


def approx_frequent_driver_zips(persons: DataFrame, support: float = 0.01) -> DataFrame:
    """Driver postal codes holding at least ``support`` of all postal-code rows."""
    return frequent_values(persons, "DRVR_ZIP", support, "zip_count_estimate")


APPROX_FREQUENT_DRIVER_ZIPS_SQL = """
SELECT DRVR_ZIP, count(*) AS zip_count_estimate FROM persons WHERE DRVR_ZIP IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM persons WHERE DRVR_ZIP IS NOT NULL)
"""

# Keep probabilities per injury stratum: every death, a tenth of injuries,
# a hundredth of everything else.
INJURY_SAMPLE_FRACTIONS = {"KILLED": 1.0, "SUSPECTED SERIOUS INJURY": 0.1,
                           "SUSPECTED MINOR INJURY": 0.1, "POSSIBLE INJURY": 0.1}
OTHER_SAMPLE_FRACTION = 0.01


def stratified_person_sample(persons: DataFrame, seed: int = 42) -> DataFrame:
    """Person rows sampled by injury severity: all deaths, 10% of injuries, 1% of the rest."""
    return stratified_sample(persons, F.col("PRSN_INJRY_SEV_ID"), INJURY_SAMPLE_FRACTIONS,
                             OTHER_SAMPLE_FRACTION, seed)
