"""One master record per vehicle, merged from every crash it was seen in."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import vin_is_well_formed
from crashlens.operators.versions import latest_versions

ATTRIBUTES = ("VEH_MAKE_ID", "VEH_MOD_YEAR", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
#: A vehicle has one make and one model year for life.
LASTING = ("VEH_MAKE_ID", "VEH_MOD_YEAR")
#: Texts and numbers that stand for no value, in any attribute.
NO_VALUES = ("NA", "UNKNOWN", "98", "99", "9999")
#: Sightings that one task takes apart into their attribute values.
TASK_ROWS = 100_000
EPOCH = "1970-01-01 00:00:00"
NEVER = 2 ** 63 - 1


def _entry(attribute: str, text: Column | None = None, number: Column | None = None) -> Column:
    none = F.lit(None)
    return F.struct(F.lit(attribute).alias("attribute"),
                    (none if text is None else text).cast("string").alias("text"),
                    (none if number is None else number).cast("bigint").alias("number"))


def _sightings(units: DataFrame) -> Column:
    """A unit row as a list of attribute values, and one entry that counts the crash itself."""
    entries = [_entry("")]
    for name in ATTRIBUTES:
        text, value = F.col(name).cast("string"), F.col(name)
        is_text = units.schema[name].dataType.typeName() == "string"
        given = text.isNotNull() & ~text.isin(*NO_VALUES) & ~text.startswith("OTHER")
        entries.append(F.when(given, _entry(name, text=value) if is_text
                              else _entry(name, number=value)))
    return F.array_compact(F.array(*entries))


def vehicle_master_records(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """One row per well-formed VIN with its most usual attributes and number of crashes.

    Each attribute takes the value seen in the most crashes, then the one seen
    last, then the smallest. ``contradictory`` marks vehicles seen with several
    makes or model years, as cloned or mistyped numbers are. Values are counted
    before they are brought together by VIN, so a number that fills a large
    part of the table is no burden to a single task. A sighting becomes up to six
    rows, which a task keeps in memory to tell them apart, so the number of tasks
    grows with the table.
    """
    tasks = math.ceil(units.count() / TASK_ROWS) or 1
    times = latest_versions(crashes, cols=["CRASH_DATE"]).select(
        "CRASH_ID", F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"),
                                     F.col("CRASH_DATE")).alias("time"))
    seen = (units.where(vin_is_well_formed("VIN")).repartition(tasks, "CRASH_ID")
            .join(times.repartition(tasks, "CRASH_ID").hint("merge"), "CRASH_ID", "left")
            .select("CRASH_ID", "VIN", "time", F.inline(_sightings(units))).distinct())
    values = seen.groupBy("VIN", "attribute", "text", "number").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(-F.max("time"), F.lit(NEVER)).alias("age"))

    def of(name: str) -> Column:
        return F.col("attribute") == name

    best = [F.min(F.when(of(name), F.struct(-F.col("n"), "age", "text", "number"))).alias(name)
            for name in ATTRIBUTES]
    merged = values.groupBy("VIN").agg(
        *best, F.sum(F.when(of(""), F.col("n"))).alias("crash_count"),
        F.greatest(*[F.count_if(of(name)) for name in LASTING]).alias("versions"))
    chosen = [F.coalesce(f"{name}.text", F.col(f"{name}.number").cast("string"))
              .cast(units.schema[name].dataType).alias(name) for name in ATTRIBUTES]
    return merged.select("VIN", *chosen, "crash_count", (F.col("versions") > 1).alias("contradictory"))


def _merged_sql(name: str) -> str:
    return f"""(SELECT VIN, arg_min(v, (-n, late, v)) AS {name}, count(*) AS k FROM (
      SELECT VIN, {name} AS v, count(DISTINCT CRASH_ID) AS n,
             coalesce(-epoch_us(max(CRASH_DATE)), 9223372036854775807) AS late
      FROM s WHERE CAST({name} AS VARCHAR) NOT IN ('NA', 'UNKNOWN', '98', '99', '9999')
               AND CAST({name} AS VARCHAR) NOT LIKE 'OTHER%' GROUP BY 1, 2) GROUP BY 1) AS {name}_t"""


VEHICLE_MASTER_RECORDS_SQL = f"""
WITH cur AS (SELECT CRASH_ID, CRASH_DATE FROM crashes QUALIFY row_number() OVER (
               PARTITION BY CRASH_ID ORDER BY RPT_SEQ_NBR DESC) = 1),
     s AS (SELECT u.*, CRASH_DATE FROM units u LEFT JOIN cur USING (CRASH_ID)
           WHERE regexp_full_match(VIN, '[A-HJ-NPR-Z0-9]{{17}}'))
SELECT VIN, {', '.join(ATTRIBUTES)}, crash_count,
       coalesce(VEH_MAKE_ID_t.k, 0) > 1 OR coalesce(VEH_MOD_YEAR_t.k, 0) > 1 AS contradictory
FROM (SELECT VIN, count(DISTINCT CRASH_ID) AS crash_count FROM s GROUP BY 1)
""" + "\n".join(f"LEFT JOIN {_merged_sql(name)} USING (VIN)" for name in ATTRIBUTES)
