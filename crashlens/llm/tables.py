"""Small helpers for the tables that the operators read and return."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_STEPS = 1 << 30


def with_fields(schema: StructType, added: str) -> StructType:
    """A new schema: the fields of ``schema`` and those that ``added`` declares."""
    return StructType(schema.fields + StructType.fromDDL(added).fields)


def balanced_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every value of ``label``, or all where there are fewer.

    Rows are chosen by a hash of ``doc_id``, so any cluster draws the same ones; the labels' counts are the only
    thing gathered before.
    """
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(_STEPS))
    return rows.where(reduce(lambda a, b: a | b, (
        (F.col(label) == F.lit(value)) & (drawn < min(_STEPS, int(_STEPS * per_label / n)))
        for value, n in counts)))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold whole groups, many at a time, from batches sorted by ``key``."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[0][key][0].as_py() != keys[0]):
            yield pa.concat_tables([*held, table.slice(0, cut)]).combine_chunks()
            held = []
        held.append(table.slice(cut))
    if held:
        yield pa.concat_tables(held).combine_chunks()
