"""Finding benchmark items inside training documents.

Each document is read through windows as long as the benchmark items. A window
can only resemble an item if they share a shingle, so windows are laid where an
item's shingle occurs, at the place the item would then start. The SimHash of a
window is looked up in tables of fingerprint blocks that return every item
within ``RADIUS`` bits, and each item found is verified by the weighted Jaccard
similarity of the shingles, which counts repeats.

The items are sent to all tasks, a bounded number of words at a time; a larger
benchmark is searched in several such blocks, each over all documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.words import split_words, text_slices, window_hashes, window_starts

#: Fingerprint blocks of eight bits, of which each may differ in ``BLOCK_BITS`` bits.
BLOCKS, BLOCK_BITS = 8, 2
#: Two fingerprints this close agree up to ``BLOCK_BITS`` bits in at least one block.
RADIUS = BLOCKS * (BLOCK_BITS + 1) - 1
#: Characters of benchmark text searched at once.
ITEM_CHARS = 4 << 20

_NEAR = [[v for v in range(256) if (v ^ u).bit_count() <= BLOCK_BITS] for u in range(256)]


def simhash(shingles: np.ndarray) -> int:
    """64-bit fingerprint: each bit is the majority of that bit over all shingles."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)), "big")


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shingles in common divided by shingles in either, repeats counted."""
    common = sum((a & b).values())
    return common / (sum(a.values()) + sum(b.values()) - common)


class ItemIndex:
    """Benchmark items by shingle, and by fingerprint block."""

    def __init__(self, items: list[tuple[int, str]], words: int):
        self.words = words
        split = split_words(pc.utf8_lower(pa.array([text for _, text in items], pa.string())))
        self.ids, self.sizes, self.shingles, self.prints = [], [], [], []
        places = defaultdict(list)
        # Items shorter than a shingle are one shingle of their own length.
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for (item, _), a, b in zip(items, split.first[:-1], split.first[1:]):
            if b - a < words:
                if b > a:
                    own = window_hashes(split.hash[a:b], int(b - a))
                    self.short[int(b - a)][int(own[0])].append(item)
                continue
            own = window_hashes(split.hash[a:b], words)
            for at, shingle in enumerate(own.tolist()):
                places[shingle].append((at, int(b - a)))
            self.ids.append(item)
            self.sizes.append(int(b - a))
            self.shingles.append(Counter(own.tolist()))
            self.prints.append(simhash(own))
        self.places = {s: sorted(set(p)) for s, p in places.items()}
        self.known = np.array(sorted(self.places), dtype=np.uint64)
        self.blocks: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(BLOCKS)]
        for i, fingerprint in enumerate(self.prints):
            for block, value in zip(self.blocks, fingerprint.to_bytes(BLOCKS, "big")):
                for near in _NEAR[value]:
                    block[near].append(i)

    def within_radius(self, fingerprint: int) -> set[int]:
        """Every item whose fingerprint differs in at most ``RADIUS`` bits."""
        found = set()
        for block, value in zip(self.blocks, fingerprint.to_bytes(BLOCKS, "big")):
            found.update(block.get(value, ()))
        return {i for i in found if (self.prints[i] ^ fingerprint).bit_count() <= RADIUS}

    def search(self, texts: pa.Array, similarity: float) -> Iterator[tuple]:
        """``(row, item_id, start, words, similarity)`` for each place that resembles an item."""
        split = split_words(pc.utf8_lower(texts))
        for size, items in self.short.items():
            own = window_hashes(split.hash, size)
            hits = np.flatnonzero(np.isin(own, np.array(list(items), np.uint64))
                                  & window_starts(split.first, size))
            rows = np.searchsorted(split.first, hits, "right") - 1
            seen = set()
            for row, at, shingle in zip(rows.tolist(), hits.tolist(), own[hits].tolist()):
                if (row, shingle) not in seen:
                    seen.add((row, shingle))
                    for item in items[shingle]:
                        yield row, item, at - int(split.first[row]), size, 1.0
        shingles = window_hashes(split.hash, self.words)
        if not len(self.known) or not len(shingles):
            return
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        hits = np.flatnonzero((self.known[at] == shingles)
                              & window_starts(split.first, self.words))
        rows = np.searchsorted(split.first, hits, "right") - 1
        windows = {(row, max(int(split.first[row]), hit - offset),
                    min(int(split.first[row + 1]), hit - offset + size))
                   for hit, row, shingle in zip(hits.tolist(), rows.tolist(),
                                                shingles[hits].tolist())
                   for offset, size in self.places[shingle]}
        for row, start, end in sorted(windows):
            own = shingles[start:end - self.words + 1]
            counts = Counter(own.tolist())
            for i in self.within_radius(simhash(own)):
                found = weighted_similarity(counts, self.shingles[i])
                if found >= similarity:
                    yield row, self.ids[i], start - int(split.first[row]), end - start, found


def benchmark_blocks(benchmark: DataFrame, max_chars: int = ITEM_CHARS) -> Iterator[list[tuple]]:
    """The benchmark's items, each block with about ``max_chars`` characters at most."""
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
             .where("item_id IS NOT NULL AND text IS NOT NULL").distinct())
    block, size = [], 0
    for item in items.orderBy("item_id", "text").toLocalIterator():
        if block and size + len(item.text) > max_chars:
            yield block
            block, size = [], 0
        block.append(tuple(item))
        size += len(item.text)
    if block:
        yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """Where documents contain benchmark items, whole or nearly so.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``start`` (words before the
    place), ``n_words`` and ``similarity`` of the best place for each pair of
    document and item. Letters are compared without case.

    An item with fewer than ``shingle_words`` words is found where all of its words
    occur in order. NULL and empty texts match nothing, on either side. Repeated
    rows are found under the same ids once.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, start long, n_words long, similarity double"
    types = [pa.int64()] * 4 + [pa.float64()]
    names = ["doc_id", "item_id", "start", "n_words", "similarity"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def matches(items: list[tuple]) -> DataFrame:
        index = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = ItemIndex(index.value, shingle_words)
            for batch in batches:
                for part in text_slices(batch):
                    ids = part["doc_id"].to_pylist()
                    found = [(ids[row], *rest) for row, *rest in own.search(part["text"],
                                                                            similarity)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(list(zip(*found)) or [()] * 5, types)],
                        names=names)

        return texts.mapInArrow(search, schema)

    found = [matches(items) for items in benchmark_blocks(benchmark)]
    if not found:
        return spark.createDataFrame([], schema)
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("similarity"), "start", "n_words")
    return (reduce(DataFrame.unionByName, found).withColumn("__rank", F.row_number().over(best))
            .where("__rank = 1").drop("__rank"))
