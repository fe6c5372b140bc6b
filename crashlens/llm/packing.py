"""Packing token sequences into as few training sequences of fixed length as possible.

Texts are tokenised once and cut only where they are longer than a sequence.
What remains is bin packing of whole numbers up to the sequence length, so a
count per length describes the whole corpus, whatever its size. The plan is
made from those counts by minimum bin slack: start a sequence with the longest
piece left, find by subset-sum dynamic programming over the lengths still
available the combination that fills it best, and repeat that combination for as long as
the counts allow. Spark then numbers the pieces of each length and looks up the
place of each number in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import with_fields
from crashlens.llm.tokens import encoder
from crashlens.llm.words import text_slices
from crashlens.session import stored

#: Pieces of one length that are numbered by one task, about.
NUMBERED = 1 << 20


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int,
                 keep_ids: bool = False) -> DataFrame:
    """The token ids of every text, cut into pieces of at most ``size``.

    Each text ends with ``end_id``. A text longer than ``size`` is cut so that
    all its pieces but the first are full. Returns ``doc_id``, ``piece``,
    ``start`` (ids of the text before the piece), ``length``, ``ids_crc32`` (of
    the ids as little-endian unsigned 32-bit numbers) and, if asked for,
    ``ids``. NULL and empty texts are just ``end_id``.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
              ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    if keep_ids:
        fields.append(("ids", pa.list_(pa.int32())))
        schema += ", ids array<int>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                ids, at = encoder(tokenizer).encode(part["text"])
                rows = []
                for doc, a, b in zip(part["doc_id"].to_pylist(), at[:-1].tolist(),
                                     at[1:].tolist()):
                    own = np.append(ids[a:b], end_id).astype("<i4")
                    ends = range(len(own) % size or size, len(own) + 1, size)
                    for k, end in enumerate(ends if len(own) > size else [len(own)]):
                        start = max(0, end - size) if k else 0
                        row = (doc, k, start, end - start, zlib.crc32(own[start:end].tobytes()))
                        rows.append((*row, own[start:end]) if keep_ids else row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, (_, t) in zip(zip(*rows), fields)],
                    names=[n for n, _ in fields])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def fullest(room: int, counts: dict[int, int]) -> list[int]:
    """Lengths from ``counts`` whose sum comes closest to ``room`` without exceeding it.

    Bit ``s`` of an integer says that some combination of the lengths so far
    adds up to ``s``; each length joins in doubling numbers of copies. Among
    equally full combinations the one with the longest pieces is taken, which
    leaves the short ones for later.
    """
    reached, steps = 1, []
    within = (1 << room + 1) - 1
    for length in sorted(n for n in counts if n <= room):
        left, copies = min(counts[length], room // length), 1
        while left > 0:
            copies = min(copies, left)
            steps.append((reached, length, copies))
            reached |= reached << length * copies & within
            left -= copies
            copies *= 2
    total, used = reached.bit_length() - 1, []
    for before, length, copies in reversed(steps):
        rest = total - length * copies
        if rest >= 0 and before >> rest & 1:
            used += [length] * copies
            total = rest
    return used


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """``(times, lengths)``: how often each combination of lengths forms a sequence."""
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        used = [longest, *fullest(size - longest, {n: c for n, c in left.items() if c})]
        left[longest] += 1
        need = {n: used.count(n) for n in set(used)}
        times = min(left[n] // k for n, k in need.items())
        for n, k in need.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
        plan.append((times, used))
    return plan


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``size``.

    Sequences have no gaps. Full pieces, the bulk of long texts, are sequences
    of their own with negative numbers and are not moved; the numbers of the others start at 0.
    ``pieces`` needs a stable order, so it should be a stored table.
    """
    full = pieces.where(F.col("length") == size).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    pieces = pieces.where(F.col("length") < size)
    counts = dict(map(tuple, pieces.groupBy("length").count().collect()))
    starts: dict[int, int] = dict.fromkeys(counts, 0)
    slots, sequence = [], 0
    for times, used in plan_sequences(counts, size):
        offset = 0
        for length in used:
            slots.append((length << 44 | starts[length], sequence, offset))
            starts[length] += times
            offset += length
        sequence += times
    first, sequences, offsets = np.array(sorted(slots) or [(0, 0, 0)], dtype=np.int64).T

    parts = 1 + max(counts.values(), default=0) // NUMBERED
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))
    numbered = pieces.withColumn("__part", part)
    before = (numbered.groupBy("length", "__part").count().withColumn(
        "__before", F.sum("count").over(Window.partitionBy("length").orderBy("__part"))
        - F.col("count")).drop("count"))
    within = F.row_number().over(
        Window.partitionBy("length", "__part").orderBy("doc_id", "piece")) - 1
    numbered = (numbered.withColumn("__within", within).join(before, ["length", "__part"])
                .withColumn("__number", F.col("__within") + F.col("__before"))
                .drop("__part", "__within", "__before"))
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["length"].to_numpy() << 44 | batch["__number"].to_numpy()
            slot = np.searchsorted(first, number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch[n] for n in names] + [pa.array(sequences[slot] + number - first[slot]),
                                             pa.array(offsets[slot])],
                names=[*names, "sequence_id", "offset"])

    return full.unionByName(numbered.mapInArrow(place, with_fields(
        pieces.schema, "sequence_id long, offset long")))


def pack_sequences(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """All texts as token pieces with their places in sequences of ``size`` tokens.

    ``docs`` has ``doc_id`` (integer) and ``text``; ``tokenizer`` is a byte-level
    BPE file in JSON form that every executor can read. Returns the columns of
    :func:`token_pieces` and ``sequence_id`` and ``offset``. Writing ``ids``
    sorted by ``sequence_id`` and ``offset`` gives the training sequences.

    NULL and empty texts take one token; an empty table gives no rows; rows
    that repeat a ``doc_id`` are packed like any others.
    """
    return place_pieces(stored(token_pieces(docs, tokenizer, size, end_id, keep_ids), "packing"),
                        size)
