"""The merge-on-read sink shared by the keyed streaming tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from crashlens.operators.versions import append_reduced, compact
from crashlens.sources.files import remove_own_folder

# Micro-batches between compactions of a merge-on-read table.
COMPACT_EVERY = 20

# Compacted generations of this run that are kept for their readers.
KEPT_GENERATIONS = 2


def merge_batch(target: str, reduce: Callable[[DataFrame], DataFrame],
                compact_every: int = COMPACT_EVERY, one_per_key: bool = False
                ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch reduced per key to ``target``.

    Batches that hold ``one_per_key`` row already, as those of a streaming
    aggregation do, are appended as they are, without grouping them again.

    Every ``compact_every`` batches the table is compacted to one row per
    key. A replayed batch appends rows that the reducer folds away. Of the
    generations that this run has compacted, all but the newest are removed.
    """
    made: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_reduced(spark, target, batch, (lambda rows: rows) if one_per_key else reduce)
        if compact_every and batch_id % compact_every == compact_every - 1:
            made.append(compact(spark, target, reduce))
            while len(made) > KEPT_GENERATIONS:
                remove_own_folder(spark, made.pop(0))
    return merge
