"""Groups of documents whose word-shingle sets overlap by a given share.

Texts become sets of shingles (runs of consecutive words). Equal sets are one
node from the start, so copies cost nothing further. Nodes that share a tile
key are compared inside that tile: sorted by set size, each node meets only
the band of sizes that can still reach the threshold, and hashed bitmap
signatures bound the overlap from above before two sets are intersected.

* **Tile keys** are bands of three minimum hashes. Two sets at the threshold
  miss all keys with a probability below ``MISS``; more similar ones far more
  rarely. Requiring three minima keeps documents apart that merely share a
  common passage.
* **Bitmaps** hold the parity of the shingles falling on each bit. Every bit in
  which two bitmaps differ proves at least one shingle in which the sets
  differ, whatever their size, so the bound never rejects a true link.
* **Groups** of many near copies are not expanded into all their pairs: the
  first pass links each node to one likely partner per tile; the second looks
  only at pairs that are still in different groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import whole_groups
from crashlens.llm.words import mix, split_words, text_slices, window_hashes
from crashlens.operators.graph import edge_components
from crashlens.session import stored

#: Chance that two sets exactly at the threshold share no tile.
MISS = 1e-9
#: Minimum hashes in one tile key.
KEY_MINIMA = 3
#: Bits of a bitmap signature, a power of two.
BITMAP_BITS = 1024

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int, lower: bool = True) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every row.

    A text with fewer words than a shingle is one shingle; without words the
    set is empty.
    """
    split = split_words(column, lower)
    hashes = window_hashes(split.hash, words)
    out = []
    for a, b in zip(split.first[:-1].tolist(), split.first[1:].tolist()):
        if b - a >= words:
            own = np.sort(hashes[a:b - words + 1])
            keep = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        else:
            out.append(window_hashes(split.hash[a:b], b - a) if b > a else _none())
    return out


def _none() -> np.ndarray:
    return np.zeros(0, np.uint64)


def _fingerprints(words: int, lower: bool, keys: int) -> Callable:
    shift = np.uint64(64 - int(math.log2(BITMAP_BITS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part["text"], words, lower)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                every = np.concatenate(sets) if sets else _none()
                at = (np.cumsum(sizes) - sizes)[full]
                tiles = np.zeros((len(full), keys), dtype=np.uint64)
                sums = np.zeros(len(full), dtype=np.uint64)
                if len(full):
                    for k in range(keys * KEY_MINIMA):
                        lowest = np.minimum.reduceat(every * _FACTORS[k], at)
                        tiles[:, k // KEY_MINIMA] += lowest * _FACTORS[-1 - k % KEY_MINIMA]
                    tiles = mix(tiles + np.arange(keys, dtype=np.uint64))
                    sums = np.add.reduceat(mix(every), at)
                bits = (every >> shift).astype(np.int64)
                rows = {"tiles": [None] * len(sets), "bitmap": [None] * len(sets)}
                hashes = np.zeros(len(sets), dtype=np.uint64)
                hashes[full] = sums
                for i, row in enumerate(full.tolist()):
                    own = bits[at[i]:at[i] + sizes[row]]
                    rows["tiles"][row] = tiles[i].view(np.int64)
                    rows["bitmap"][row] = np.packbits(
                        np.bincount(own, minlength=BITMAP_BITS) & 1).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes), pa.array(hashes.view(np.int64)),
                     pa.array(rows["tiles"], pa.list_(pa.int64())),
                     pa.array(rows["bitmap"], pa.binary())],
                    names=["doc_id", "n_shingles", "set_hash", "tiles", "bitmap"])

    return run


def _likely_pairs(percent: int, across: bool) -> Callable:
    """Pairs whose sizes and bitmaps allow the threshold, inside each tile.

    Without ``across`` each node is paired with one other; with it, with all
    nodes of other groups.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            tile, node, size, group = (table[c].to_numpy() for c in ("tile", "node", "n", "group"))
            maps = np.frombuffer(b"".join(table["bitmap"].to_pylist()), dtype=np.uint64)
            maps = maps.reshape(len(tile), -1)
            ends = np.searchsorted(tile, tile, "right")
            found = []
            starts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
            mixed = np.minimum.reduceat(group, starts) < np.maximum.reduceat(group, starts)
            mixed = np.repeat(mixed, np.diff(np.append(starts, len(tile))))
            paired = np.zeros(len(tile), dtype=bool)
            for i in np.flatnonzero(mixed).tolist():
                most = i + 1 + int(np.searchsorted(size[i + 1:ends[i]], size[i] * 100 // percent,
                                                   "right"))
                # Bitmaps are read only where a link would tell something new.
                other = group[i + 1:most] != group[i] if across else ~paired[i + 1:most]
                other = np.flatnonzero(other) + i + 1
                if not len(other):
                    continue
                differ = np.bitwise_count(maps[other] ^ maps[i]).sum(axis=1, dtype=np.int64)
                both = size[i] + size[other]
                hit = other[(both - differ) // 2 * (100 + percent) >= percent * both]
                paired[hit] = True
                found += [(node[i], node[j]) if node[i] < node[j] else (node[j], node[i])
                          for j in hit]
            pairs = np.unique(np.array(found, dtype=np.int64).reshape(-1, 2), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                             names=["a", "b"])

    return run


def _linked(percent: int) -> Callable:
    """Keeps the pairs whose exact intersection reaches the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (left, right))
                at = np.searchsorted(y, x)
                at[at == len(y)] = 0
                common = int(np.count_nonzero(y[at] == x))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                   lower: bool = True) -> DataFrame:
    """The group of every document under "shingle sets overlap by ``percent``".

    ``docs`` has ``doc_id`` (integer, unique) and ``text``. Two documents are
    linked when ``100 * intersection >= percent * union`` of their sets of
    ``shingle_words``-word shingles; ``lower`` folds A-Z first. Returns one row
    per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable over links.

    Texts without words (NULL, empty, white space) have no shingles and link
    with nothing; texts shorter than a shingle link when their word sequences
    are equal. Rows without ``doc_id`` get no group; rows that share a
    ``doc_id`` count as one document with all of their links.
    """
    reach = (percent / 100) ** KEY_MINIMA
    keys = math.ceil(math.log(MISS) / math.log(1 - reach)) if reach < 1 else 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = stored(texts.mapInArrow(
        _fingerprints(shingle_words, lower, keys),
        "doc_id long, n_shingles long, set_hash long, tiles array<long>, bitmap binary"),
        "similar-sets")

    equal = (prints.where("n_shingles > 0 AND doc_id IS NOT NULL")
             .groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("node")))
    nodes = (prints.join(equal.select("node", F.col("set_hash").alias("h")),
                         (F.col("doc_id") == F.col("node")) & (F.col("set_hash") == F.col("h")))
             .select("node", F.col("n_shingles").alias("n"), "tiles", "bitmap"))
    placed = nodes.select("node", F.explode("tiles").alias("tile"))
    crowded = placed.groupBy("tile").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
    members = stored(placed.join(crowded, "tile", "left_semi")
                     .join(nodes.select("node", "n", "bitmap"), "node"), "similar-sets")

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([s.tobytes() for s in shingle_sets(
                        part["text"], shingle_words, lower)], pa.binary())],
                    names=["node", "shingles"])

    # Members grow with the corpus, so their ids are never sent to all tasks.
    chosen = members.select(F.col("node").alias("doc_id")).distinct().hint("merge")
    sets = stored(texts.join(chosen, "doc_id", "left_semi")
                  .mapInArrow(as_sets, "node long, shingles binary"), "similar-sets")

    def links(grouped: DataFrame, across: bool) -> DataFrame:
        pairs = (grouped.repartition("tile").sortWithinPartitions("tile", "n", "node")
                 .mapInArrow(_likely_pairs(percent, across), "a long, b long").distinct())
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
        return stored(pairs.join(left, "a").join(right, "b")
                      .mapInArrow(_linked(percent), "a long, b long"), "similar-sets")

    close = links(members.withColumn("group", F.col("node")), False)
    groups = edge_components(close, "a", "b")
    regrouped = (members.join(groups, "node", "left")
                 .withColumn("group", F.coalesce("component", "node")).drop("component"))
    between = links(regrouped, True)
    if not between.isEmpty():
        groups = edge_components(close.unionByName(between), "a", "b")
    classes = equal.join(groups, "node", "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return (prints.select("doc_id", "n_shingles", "set_hash")
            .join(classes, ["set_hash", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component_id", "doc_id")).alias("component_id")))
