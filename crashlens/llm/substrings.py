"""Removal of passages that an earlier document already holds.

A window of ``min_words`` consecutive words counts as repeated when the same
words in the same order also start somewhere in a document with a smaller id.
Testing every window of a corpus moves one hash per word. Instead, short
windows are tested first, and only where a short window occurs in two
documents is it extended to twice its length, until ``min_words`` is reached
or no candidate survives. Every long window names one short window inside it
by content alone (the one with the smallest hash), so equal long windows always name equal short
ones, and neighbouring windows mostly share theirs: the first level moves
about a quarter of the hashes.

Hashes travel packed in arrays, one row per task and hash range. Of equal
hashes in one batch only the smallest document is sent on, because the others
are known to be repeats; so a passage that a third of all documents share
costs each range one hash per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import with_fields
from crashlens.llm.words import Words, split_words, text_slices, window_hashes, window_starts
from crashlens.session import stored

#: The first level's windows have at least this many words.
SEED_WORDS = 6
#: Each level reads the remaining candidates again, so there are at most this many.
LEVELS = 3


def level_sizes(min_words: int) -> list[int]:
    """Window lengths from short to ``min_words``, each at most twice the one before."""
    sizes = [min_words]
    while sizes[0] >= 2 * SEED_WORDS and len(sizes) < LEVELS:
        sizes.insert(0, -(-sizes[0] // 2))
    return sizes


def _smallest_at(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of ``width`` values from each position on, first on ties."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


class _Windows:
    """All windows of ``min_words`` words in a batch, and what stands for them at each level."""

    def __init__(self, words: Words, min_words: int):
        self.words, self.size = words, min_words
        self.start = np.flatnonzero(window_starts(words.first, min_words))
        self.row = np.searchsorted(words.first, self.start, "right") - 1

    def keys(self, size: int) -> np.ndarray:
        """Hash of the ``size``-word window that stands for each long window."""
        hashes = window_hashes(self.words.hash, size)
        if size == self.size or not len(self.start):
            return hashes[self.start]
        seed = level_sizes(self.size)[0]
        seeds = hashes if size == seed else window_hashes(self.words.hash, seed)
        smallest = _smallest_at(seeds, self.size - seed + 1)[self.start]
        return hashes[np.minimum(smallest, self.start + self.size - size)]


def _listed(rows: np.ndarray, keys: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each key is in the list of its row; ``rows`` ascend."""
    found = np.zeros(len(keys), dtype=bool)
    bounds = np.searchsorted(rows, np.arange(len(lists) + 1))
    for i in np.flatnonzero(np.diff(bounds)):
        if lists[i].is_valid:
            known = np.sort(lists[i].values.to_numpy().view(np.uint64))
            own = keys[bounds[i]:bounds[i + 1]]
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            found[bounds[i]:bounds[i + 1]] = known[at] == own
    return found


def _in_two_documents(docs: DataFrame, keys_of: Callable, later_only: bool) -> DataFrame:
    """``(doc_id, keys)``: the keys of each document that another document has too.

    ``keys_of`` gives row numbers and keys of a record batch. With
    ``later_only`` the document with the smallest id of each key is left out.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            ids, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for part in text_slices(batch.filter(batch["doc_id"].is_valid())):
                rows, found = keys_of(part)
                changed = np.ones(len(found), dtype=bool)
                changed[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
                ids.append(part["doc_id"].to_numpy()[rows[changed]])
                keys.append(found[changed])
            ids, keys = np.concatenate(ids), np.concatenate(keys)
            ids, keys, first, shared = _grouped(ids, keys)
            settled = ~first if later_only else shared
            out_ids, out_keys = ids[first], keys[first]
            at = np.searchsorted(out_keys >> np.uint64(32), _bounds(ranges))
            rows = [(k, False, out_keys[a:b].tobytes(), out_ids[a:b].tobytes())
                    for k, (a, b) in enumerate(zip(at[:-1], at[1:])) if b > a]
            if settled.any():
                rows.append((number % ranges, True, keys[settled].tobytes(),
                             ids[settled].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 4, (
                    pa.int32(), pa.bool_(), pa.binary(), pa.binary()))],
                names=["range", "settled", "keys", "ids"])

    def compare(part: pa.Table) -> pa.Table:
        def column(name: str, kind: type, settled: bool) -> np.ndarray:
            return np.frombuffer(b"".join(
                x for x, s in zip(part[name].to_pylist(), part["settled"].to_pylist())
                if s == settled), dtype=kind)

        ids, keys, first, shared = _grouped(column("ids", np.int64, False),
                                            column("keys", np.uint64, False))
        keep = ~first if later_only else shared
        return pa.table({
            "doc_id": np.concatenate([ids[keep], column("ids", np.int64, True)]),
            "key": np.concatenate([keys[keep], column("keys", np.uint64, True)]).view(np.int64)})

    packed = docs.mapInArrow(gather, "range int, settled boolean, keys binary, ids binary")
    return (packed.groupBy("range").applyInArrow(compare, "doc_id long, key long")
            .groupBy("doc_id").agg(F.collect_list("key").alias("keys")))


def _bounds(ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of 32-bit values starts, and the end."""
    return np.array([-(-(k << 32) // ranges) for k in range(ranges + 1)], dtype=np.uint64)


def _grouped(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs sorted by key and id; masks of the first of each key and of shared keys."""
    order = np.lexsort((ids, keys))
    ids, keys = ids[order], keys[order]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    distinct = first.copy()
    distinct[1:] |= ids[1:] != ids[:-1]
    ids, keys, first = ids[distinct], keys[distinct], first[distinct]
    shared = ~first
    shared[:-1] |= shared[1:]
    return ids, keys, first, shared


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Documents without the words that an earlier document's passages cover.

    ``docs`` has ``doc_id`` (integer) and ``text``. A word goes if any window of
    ``min_words`` words over it also starts in a document with a smaller
    ``doc_id``; windows are judged on the texts as given. All columns are
    kept, and three are added (replacing columns of those names): ``n_words``
    and ``n_removed`` (long), and ``kept_text``, the remaining words joined by
    one space.

    NULL and empty texts have no words. Repeats inside one document stay, and
    so do rows without ``doc_id``; rows that share a ``doc_id`` count as one
    document. Texts shorter than ``min_words`` words are never touched.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = level_sizes(min_words)
    survivors = None
    for level, size in enumerate(sizes):
        def keys_of(batch: pa.RecordBatch, size=size, before=sizes[level - 1] if level else 0):
            windows = _Windows(split_words(batch["text"]), min_words)
            rows, keys = windows.row, windows.keys(size)
            if before:
                alive = _listed(rows, windows.keys(before), batch["keys"])
                rows, keys = rows[alive], keys[alive]
            return rows, keys

        candidates = texts if survivors is None else texts.join(survivors, "doc_id")
        survivors = stored(_in_two_documents(candidates, keys_of, size == min_words), "substrings")
        if survivors.isEmpty():
            break

    added = [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = _listed_words(part, min_words)
                kept = []
                for text, gone in zip(part["text"].to_pylist(), found):
                    words = (text or "").encode().split()
                    if gone is not None:
                        words = list(compress(words, ~gone))
                    kept.append((len(words) + (0 if gone is None else int(gone.sum())),
                                 0 if gone is None else int(gone.sum()), b" ".join(words).decode()))
                names = [n for n in part.schema.names if n != "__keys"]
                yield pa.RecordBatch.from_arrays(
                    [part[n] for n in names]
                    + [pa.array(x, t) for x, (_, t) in zip(zip(*kept), added)],
                    names=names + [n for n, _ in added])

    repeated = survivors.select(F.col("doc_id").alias("__id"), F.col("keys").alias("__keys"))
    joined = docs.join(repeated, F.col("doc_id").cast("long") == F.col("__id"), "left").drop("__id")
    return joined.mapInArrow(remove, with_fields(
        docs.schema, "n_words long, n_removed long, kept_text string"))


def _listed_words(batch: pa.RecordBatch, min_words: int) -> list[np.ndarray | None]:
    """Per row, a mask of the words under its listed windows; None where there are none."""
    out: list[np.ndarray | None] = [None] * batch.num_rows
    lists = batch["__keys"]
    if lists.null_count < batch.num_rows:
        words = split_words(batch["text"])
        windows = _Windows(words, min_words)
        hit = windows.start[_listed(windows.row, windows.keys(min_words), lists)]
        edges = np.zeros(len(words.start) + 1, dtype=np.int64)
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + min_words, -1)
        covered = np.cumsum(edges)[:-1] > 0
        for i in np.flatnonzero(lists.is_valid()):
            out[i] = covered[words.first[i]:words.first[i + 1]]
    return out
