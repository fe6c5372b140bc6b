"""Merging versioned records: keep the best version per key.

Crash reports arrive as versions (original, then amendments). The current
table holds, per key, the version with the highest version number; arrival
order never decides. The merge is a grouped ``max`` of a struct led by the
ordering columns, so it combines map-side before the shuffle, gives the same
table whatever the batch order, and is idempotent when a batch is replayed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.files import folder_names, move_into_place

#: Merged tables keep each compacted state in a folder of this name and a number.
GENERATION = "generation-"


def best_versions(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column],
                  cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` struct is greatest.

    ``order`` lists ordering expressions, compared left to right; negate a
    column to prefer its smallest value. Rows tied on ``order`` must be equal
    in ``cols`` (true for verbatim repeats of one version).
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (cols or df.columns) if c not in keys]
    ordering = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ordering, *[F.col(c) for c in cols])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in cols])


def latest_versions(df: DataFrame, key: str = "CRASH_ID", version: str = "RPT_SEQ_NBR",
                    cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key with the highest ``version``; other columns from that row.

    ``cols`` narrows the carried columns (column pruning reaches the scan);
    the version column is always kept.
    """
    keep = list(df.columns) if cols is None else list(dict.fromkeys([key, version, *cols]))
    out = best_versions(df.select(*keep), key, [F.col(version)])
    return out.select(*keep)


def as_of(df: DataFrame, cutoff: str, received: str = "RPT_RECEIVED_TS",
          key: str = "CRASH_ID", version: str = "RPT_SEQ_NBR") -> DataFrame:
    """The current table as it stood at ``cutoff``: versions received by then only."""
    seen = df.where(F.col(received) <= F.lit(cutoff).cast("timestamp_ntz"))
    return latest_versions(seen, key, version)


def _generations(spark: SparkSession, path: str) -> list[str]:
    """Folders of the merged table at ``path`` that were published, oldest first."""
    names = [n for n in folder_names(spark, path) if n.startswith(GENERATION)]
    return [f"{path.rstrip('/')}/{n}" for n in sorted(names)]


def append_reduced(spark: SparkSession, path: str, updates: DataFrame,
                   reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Appends the reduced ``updates`` to the merged table at ``path``.

    The cost is that of the update alone, however large the table. Readers
    apply the same ``reduce`` (``read_reduced``), which must combine any number
    of rows per key into one, whatever their order, and be idempotent; so rows
    appended again by a replayed batch change nothing. ``compact`` folds the
    appended rows into one row per key. ``updates`` are computed only once, so
    without any an empty file is appended.
    """
    made = _generations(spark, path)
    target = made[-1] if made else f"{path.rstrip('/')}/{GENERATION}{0:09d}"
    reduce(updates).write.mode("append").parquet(target)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the merged table at ``path`` as stored, possibly several per key."""
    return spark.read.parquet(_generations(spark, path)[-1])


def read_reduced(spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame]
                 ) -> DataFrame:
    """The merged table at ``path`` with one row per key."""
    return reduce(read_merged(spark, path))


def compact(spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame]) -> str:
    """Stores the merged table at ``path`` anew with one row per key.

    The new generation is written beside the live one and published by one
    rename, so a stop at any point leaves a complete table. Returns its folder.
    Older generations stay for those who still read them.
    """
    newest = _generations(spark, path)[-1]
    number = int(newest.rsplit(GENERATION, 1)[1]) + 1
    staged = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    reduce(read_merged(spark, path)).write.parquet(staged)
    target = f"{path.rstrip('/')}/{GENERATION}{number:09d}"
    move_into_place(spark, staged, target)
    return target
