"""Keyword mentions in investigators' crash narratives.

Each current narrative is read whole: it is upper-cased and split into words
at every character that is not a letter or digit, and a keyword counts when
it is one of the words (a whole-word match, so ``DEER`` does not match
``DEERFIELD``). Narratives never leave the scan: what moves to find each crash's
latest version are the keywords found in them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import FATAL_SEVERITY
from crashlens.operators.versions import latest_versions
from crashlens.plans.trends import LATEST_CRASHES_SQL

# Circumstance keywords looked for in narratives: animals, phones, work zones,
# road surface and visibility, pedestrians, impairment checks, video evidence.
KEYWORDS = ("ANIMAL", "DEER", "PHONE", "CONSTRUCTION", "WORKERS", "WET", "ICE", "FOG",
            "PEDESTRIAN", "SOBRIETY", "ALCOHOLIC", "CAMERA")

WORD_SPLIT = r"[^\p{L}\p{N}]+"


def narrative_words(col: str = "INVESTIGATOR_NARRATIVE") -> F.Column:
    """The distinct upper-case words of a whole narrative."""
    return F.array_distinct(F.split(F.upper(F.col(col)), WORD_SPLIT))


def narrative_keyword_counts(crashes: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Per keyword: current crashes whose narrative mentions it, fatal ones, and their share."""
    found = F.array_intersect(narrative_words(), F.array(*[F.lit(kw) for kw in keywords]))
    words = latest_versions(crashes.select(
        "CRASH_ID", "RPT_SEQ_NBR", found.alias("__w"),
        (F.col("CRASH_SEV_ID") == FATAL_SEVERITY).alias("__fatal")))
    aggs = []
    for i, kw in enumerate(keywords):
        hit = F.coalesce(F.array_contains("__w", kw), F.lit(False))
        aggs.append(F.sum(hit.cast("long")).alias(f"__c{i}"))
        aggs.append(F.sum((hit & F.coalesce("__fatal", F.lit(False))).cast("long")).alias(f"__f{i}"))
    wide = words.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(kw).alias("keyword"),
                               F.coalesce(F.col(f"__c{i}"), F.lit(0)).alias("crash_count"),
                               F.coalesce(F.col(f"__f{i}"), F.lit(0)).alias("fatal_count"))
                      for i, kw in enumerate(keywords)])
    out = wide.select(F.explode(pairs).alias("__p")).select("__p.*")
    return out.withColumn("fatal_share", F.when(F.col("crash_count") > 0,
                                                F.col("fatal_count") / F.col("crash_count")))


NARRATIVE_KEYWORD_COUNTS_SQL = f"""
WITH c AS ({LATEST_CRASHES_SQL}),
     w AS (SELECT list_distinct(regexp_split_to_array(upper(INVESTIGATOR_NARRATIVE), '[^\\p{{L}}\\p{{N}}]+')) AS words,
                  CRASH_SEV_ID = 'K - FATAL INJURY' AS fatal FROM c),
     k AS (SELECT unnest([{", ".join(f"'{k}'" for k in KEYWORDS)}]) AS keyword)
SELECT k.keyword,
       CAST(count(w.words) FILTER (WHERE list_contains(w.words, k.keyword)) AS BIGINT) AS crash_count,
       CAST(count(w.words) FILTER (WHERE list_contains(w.words, k.keyword) AND w.fatal) AS BIGINT) AS fatal_count,
       CASE WHEN count(w.words) FILTER (WHERE list_contains(w.words, k.keyword)) > 0 THEN
         (count(w.words) FILTER (WHERE list_contains(w.words, k.keyword) AND w.fatal))::DOUBLE
         / count(w.words) FILTER (WHERE list_contains(w.words, k.keyword)) END AS fatal_share
FROM k, w GROUP BY k.keyword
"""
