"""Near-duplicate embeddings through learned binary codes.

Iterative quantisation learns rotations after which the signs of a vector's
components form balanced bits that keep close vectors close. The codes are cut
into keys, one table per key. Vectors that share a key in any table are
compared with their original components in double precision.

Signs are taken around the mean of all vectors. Seen from there, a pair at the
threshold is the further apart the closer it lies to the mean, so the number of
tables follows from the distances of sampled vectors from the mean, the key
length and the wanted recall. The key length is the one with the least work for
the number of vectors: short keys mean more comparisons, long ones more tables. Buckets over ``BLOCK`` vectors are compared block by block in
separate tasks. A pair that meets in several tables counts in the first only,
and tasks report counts and groups, never the pairs.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import whole_groups
from crashlens.operators.graph import edge_components
from crashlens.session import stored

#: Vectors from which the rotations are learned, at most.
SAMPLE = 10_000
#: Expected share of the pairs exactly at the threshold that meet in a table.
RECALL = 0.97
#: Vectors of one bucket compared at once.
BLOCK = 1024
#: Comparisons that take about as long as bringing a vector to one more bucket.
MOVE = 500


def learn_rotations(vectors: np.ndarray, count: int, rounds: int = 30) -> tuple[np.ndarray, ...]:
    """The vectors' mean and ``count`` rotations side by side.

    Each starts from a random rotation and alternates between rounding the
    rotated vectors to -1 and 1, and turning them as close as possible to that.
    """
    mean = vectors.mean(axis=0)
    centred, dim = vectors - mean, vectors.shape[1]
    rng, found = np.random.default_rng(5), []
    for _ in range(count):
        rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(centred.T @ np.where(centred @ rotation >= 0, 1.0, -1.0))
            rotation = u @ v
        found.append(rotation)
    return mean, np.concatenate(found, axis=1)


def table_shape(vectors: int, threshold: float, spread: np.ndarray) -> tuple[int, int]:
    """Bits per key and number of tables for so many vectors.

    ``spread`` has squared distances of sampled vectors from the mean. Without
    bits, all vectors share the one bucket of one table.
    """
    cosine = 1 - (1 - threshold) / np.maximum(spread, 1e-9)
    agree = 1 - np.arccos(np.clip(cosine, -1, 1)) / math.pi
    shapes = []
    for bits in range(math.ceil(math.log2(max(2, vectors))) + 1):
        miss = 1 - agree ** bits
        tables = 1 + bisect_left(range(1, 1 << 40), True,
                                 key=lambda k: (miss ** k).mean() <= 1 - RECALL)
        bucket = vectors / 2 ** bits
        shapes.append((tables * (MOVE * math.ceil(bucket / BLOCK) + bucket), bits, tables))
    return min(shapes)[1:]


def _compare(threshold: float, dim: int) -> callable:
    """Link counts and groups inside each block of a bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket, node, place, side, weight = (table[c].to_numpy() for c in (
                "bucket", "node", "place", "side", "weight"))
            unit = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(-1, dim)
            keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64)
            keys = keys.reshape(len(node), -1)
            edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
            rows = []
            for a, b in zip(edges[:-1], edges[1:]):
                near = unit[a:b] @ unit[a:b].T >= threshold
                own = side[a:b]
                if own[0] >= 0:
                    near &= own[:, None] != own
                np.fill_diagonal(near, False)
                i, j = np.nonzero(near)
                before = keys[a:b, :place[a]]
                earlier = np.concatenate([(before[i[k:k + 65536]] == before[j[k:k + 65536]])
                                          .any(axis=1) for k in range(0, len(i), 65536)] or [i > 0])
                near[i[earlier], j[earlier]] = False
                linked = np.flatnonzero(near.any(axis=1))
                if not len(linked):
                    continue
                near, ids = near[np.ix_(linked, linked)], node[a:b][linked]
                lowest = ids
                while True:
                    new = np.minimum(lowest, np.where(near, lowest, lowest.max()).min(axis=1))
                    if (new == lowest).all():
                        break
                    lowest = new
                rows.append((ids, lowest, near @ weight[a:b][linked]))
            out = [np.concatenate(x) for x in zip(*rows)] or [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out],
                                             names=["a", "b", "n"])

    return run


def _links(vectors: DataFrame, dim: int, count: int, threshold: float) -> DataFrame:
    """``(a, b, n)``: ``n`` further links of vector ``a``, which belongs with vector ``b``."""
    drawn = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < min(1 << 30, int((1 << 30)
                                                                        * SAMPLE / count))
    sample = vectors.where(drawn).select("node", "unit").toArrow().sort_by("node")
    known = np.frombuffer(b"".join(sample["unit"].to_pylist())).reshape(-1, dim)
    if not len(known):
        known = np.eye(dim)
    spread = ((known - known.mean(axis=0)) ** 2).sum(axis=1)
    bits, tables = table_shape(count, threshold, spread)
    mean, rotation = learn_rotations(known, max(1, -(-bits * tables // dim)))
    places = 1 << np.arange(bits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = np.frombuffer(b"".join(batch["unit"].to_pylist())).reshape(-1, dim)
            code = ((unit - mean) @ rotation >= 0)[:, :bits * tables]
            keys = code.reshape(len(unit), tables, bits) @ places
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary()),
                 pa.array(list(keys), pa.list_(pa.int64()))], names=[*batch.schema.names, "keys",
                                                                    "key"])

    coded = stored(vectors.mapInArrow(
        encode, "node long, weight long, unit binary, keys binary, key array<long>"), "embeddings")
    placed = coded.select("node", F.posexplode("key").alias("place", "key"))
    full = (placed.groupBy("place", "key").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
            .select("place", "key", F.ceil(F.col("k") / BLOCK).alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # In a bucket of several blocks, every pair of blocks meets once.
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = (placed.join(full, ["place", "key"]).withColumn("block", block)
           .withColumn("other", meets)
           .withColumn("bucket", F.xxhash64("place", "key", F.least("block", "other"),
                                            F.greatest("block", "other")))
           .withColumn("side", F.lit(-1).cast("long")))
    # A block that meets itself compares all of its pairs, two blocks only pairs between them.
    apart = (met.groupBy("bucket").agg(F.min("block").alias("low"), F.max("block").alias("high"),
                                       F.max(F.col("block") != F.col("other")).alias("two")))
    met = (met.join(apart, "bucket").where(~F.col("two") | (F.col("low") != F.col("high")))
           .withColumn("side", F.when(F.col("two"), F.col("block")).otherwise(F.col("side")))
           .select("node", "bucket", F.col("place").cast("long"), "side"))
    rows = met.join(coded.select("node", "weight", "unit", "keys"), "node")
    return (rows.repartition("bucket").sortWithinPartitions("bucket", "node")
            .mapInArrow(_compare(threshold, dim), "a long, b long, n long"))


def similar_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Direct links and group of every vector under a cosine of at least ``threshold``.

    ``embeddings`` has ``vec_id`` (integer, unique) and ``embedding`` (array of
    numbers). Returns per row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest ``vec_id`` reachable over links) and
    ``kept`` (whether that is the vector itself).

    Pairs exactly at the threshold are found with the probability ``RECALL``,
    closer ones more surely, and no pair below it is linked. Vectors that are
    NULL, zero, or hold NULL or non-finite components link with nothing;
    neither do vectors of different lengths, or rows without ``vec_id``.
    Equal vectors are compared once.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite
                        & F.exists("embedding", lambda x: x != 0))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for vector in batch["embedding"]:
                x = vector.values.to_numpy()
                x = x / np.abs(x).max()
                units.append((x / np.linalg.norm(x)).tobytes())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(units, pa.binary())],
                                             names=["vec_id", "unit"])

    units = stored(usable.mapInArrow(scaled, "vec_id long, unit binary"), "embeddings")
    equal = stored(units.groupBy("unit").agg(F.min("vec_id").alias("node"),
                                             F.count(F.lit(1)).alias("weight")), "embeddings")
    lengths = equal.groupBy(F.octet_length("unit").alias("bytes")).count().collect()
    found = [_links(equal.where(F.octet_length("unit") == size).select("node", "weight", "unit"),
                    size // 8, count, threshold) for size, count in lengths]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(reduce(DataFrame.unionByName, found), "embeddings")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = edge_components(links, "a", "b")
    classes = (equal.join(counts, "node", "left").join(groups, "node", "left")
               .select("unit", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    linked = units.join(classes, "unit").select("vec_id", "n_links", "component_id")
    return (rows.select("vec_id").join(linked.dropDuplicates(["vec_id"]), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
