"""Circumstances that crashes have in common, and how often such crashes are fatal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import FATAL_SEVERITY, is_real
from crashlens.operators.versions import latest_versions
from crashlens.session import stored

#: Values that name no circumstance.
NO_CIRCUMSTANCE = ("NONE", "NA", "UNKNOWN")


def circumstance_sets(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """``(items, n, fatal)``: crashes and fatal crashes per set of circumstances.

    Each crash counts once, in its latest version, with the factors of all its
    units. ``items`` is sorted, and empty for crashes without circumstances.
    """
    def named(kind: str, col: str) -> F.Column:
        return F.when(is_real(col, NO_CIRCUMSTANCE), F.concat(F.lit(f"{kind}="), F.col(col)))

    factors = (units.select("CRASH_ID", F.explode(F.array(
        named("FACTOR", "CONTRIB_FACTR_1_ID"), named("FACTOR", "CONTRIB_FACTR_2_ID"))).alias("item"))
        .where("item IS NOT NULL").groupBy("CRASH_ID").agg(F.collect_set("item").alias("factors")))
    latest = latest_versions(crashes, cols=["CRASH_SEV_ID", "WTHR_COND_ID", "LIGHT_COND_ID"])
    own = F.array_compact(F.array(named("WEATHER", "WTHR_COND_ID"), named("LIGHT", "LIGHT_COND_ID")))
    items = F.array_sort(F.concat(own, F.coalesce("factors", F.array().cast("array<string>"))))
    return (latest.join(factors, "CRASH_ID", "left")
            .select(items.alias("items"), (F.col("CRASH_SEV_ID") == FATAL_SEVERITY).alias("fatal"))
            .groupBy("items").agg(F.count(F.lit(1)).alias("n"), F.count_if("fatal").alias("fatal")))


def fatal_circumstance_patterns(crashes: DataFrame, units: DataFrame, percent: int = 1,
                                largest: int = 3) -> DataFrame:
    """Sets of up to ``largest`` circumstances that ``percent`` of all crashes share.

    ``lift`` says how many times the average their share of fatal crashes is;
    it is NULL if no crash is fatal. Crashes with the same circumstances are
    counted together first. Larger patterns are then grown from the frequent
    ones, since every part of a frequent pattern is frequent itself.
    """
    sets = stored(circumstance_sets(crashes, units).withColumn(
        "set", F.monotonically_increasing_id()), "patterns")
    total = sets.agg(F.sum("n").alias("all_n"), F.sum("fatal").alias("all_fatal"))

    def frequent(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy("pattern").agg(F.sum("n").alias("n"),
                                                   F.sum("fatal").alias("fatal"))
        return counts.join(F.broadcast(total), F.col("n") * 100 >= F.col("all_n") * percent)

    # One row per set and frequent pattern in it; ``items`` may still follow the pattern.
    grown = sets.withColumn("pattern", F.array().cast("array<string>"))
    levels = []
    for _ in range(largest):
        longer = grown.select("set", "n", "fatal", "items", F.posexplode("items").alias("at", "item"),
                              "pattern")
        longer = longer.select("set", "n", "fatal", F.concat("pattern", F.array("item"))
                               .alias("pattern"),
                               F.slice("items", F.col("at") + 2, F.size("items")).alias("items"))
        levels.append(stored(frequent(longer), "patterns"))
        grown = longer.join(levels[-1].select("pattern"), "pattern", "left_semi")
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    share = F.col("fatal") / F.col("n")
    lift = F.when(F.col("all_fatal") > 0, share / (F.col("all_fatal") / F.col("all_n")))
    return found.select(F.array_join("pattern", " + ").alias("pattern"),
                        F.col("n").alias("crash_count"), F.col("fatal").alias("fatal_count"),
                        lift.alias("lift"))


FATAL_CIRCUMSTANCE_PATTERNS_SQL = """
WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (
               PARTITION BY CRASH_ID ORDER BY RPT_SEQ_NBR DESC) = 1),
     raw AS (SELECT CRASH_ID, 'WEATHER=' AS k, WTHR_COND_ID AS v FROM cur
             UNION ALL SELECT CRASH_ID, 'LIGHT=', LIGHT_COND_ID FROM cur
             UNION ALL SELECT CRASH_ID, 'FACTOR=', CONTRIB_FACTR_1_ID FROM units
             UNION ALL SELECT CRASH_ID, 'FACTOR=', CONTRIB_FACTR_2_ID FROM units),
     items AS (SELECT DISTINCT CRASH_ID, k || v AS item FROM raw SEMI JOIN cur USING (CRASH_ID)
               WHERE v NOT IN ('NONE', 'NA', 'UNKNOWN')),
     sets AS (SELECT CRASH_ID, item AS pattern FROM items
              UNION ALL SELECT a.CRASH_ID, a.item || ' + ' || b.item
                        FROM items a JOIN items b ON a.CRASH_ID = b.CRASH_ID AND a.item < b.item
              UNION ALL SELECT a.CRASH_ID, a.item || ' + ' || b.item || ' + ' || c.item
                        FROM items a JOIN items b ON a.CRASH_ID = b.CRASH_ID AND a.item < b.item
                        JOIN items c ON a.CRASH_ID = c.CRASH_ID AND b.item < c.item),
     total AS (SELECT count(*) AS n, count(*) FILTER (CRASH_SEV_ID = 'K - FATAL INJURY') AS f FROM cur)
SELECT pattern, count(*) AS crash_count,
       count(*) FILTER (CRASH_SEV_ID = 'K - FATAL INJURY') AS fatal_count,
       CASE WHEN any_value(total.f) > 0 THEN count(*) FILTER (CRASH_SEV_ID = 'K - FATAL INJURY')
            / count(*) / (any_value(total.f) / any_value(total.n)) END AS lift
FROM sets JOIN cur USING (CRASH_ID), total GROUP BY 1 HAVING count(*) * 100 >= any_value(total.n)
"""
