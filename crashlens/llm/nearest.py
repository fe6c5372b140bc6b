"""Exact top-k search by inner product with vector-approximation files.

Vectors of whole numbers are kept twice: exactly, and as the numbers of the
cells (``CELLS`` per dimension, one byte each) that their components fall in.
A scan of the cells bounds every score from above. Exact vectors are then read
in the order of these bounds, until the k-th best score found so far is higher
than every bound left, which makes the result certain.

Queries are dealt into blocks of bounded size and vectors into parts. One task
streams one part past one block and keeps k results per query, so its memory
does not depend on the number of vectors; the best of all parts remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells per dimension of an approximation.
CELLS = 64
#: Queries that one task searches for.
QUERY_BLOCK = 1 << 19
#: Queries whose bounds are held at once.
QUERY_TILE = 2048
#: Vectors that justify a further part, and the most parts there are.
PART_VECTORS, PARTS = 1 << 13, 64
#: Exact products computed at once.
READ_ROWS = 1 << 16

_PACKED = ("cell int, vectors boolean, ids binary, dim int, exact binary, item int, codes binary, "
           "low binary, width binary")
_FIELDS = _PACKED.replace(",", "").split()


def _same_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and component matrix of the vectors of each length in a batch."""
    lists = batch.column(1)
    ids = batch.column(0).to_numpy()
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield ids[rows], flat[offsets[rows][:, None] + np.arange(length)]


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    low, high = (int(values.min()), int(values.max())) if values.size else (0, 0)
    for kind in (np.int8, np.int16, np.int32):
        if np.iinfo(kind).min <= low and high <= np.iinfo(kind).max:
            return values.astype(kind)
    return values


def _pack(vectors: bool, blocks: int, parts: int):
    """Rows of many vectors each, one copy for every task that needs them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            rows = []
            for ids, values in _same_length(batch):
                dim = values.shape[1]
                low, width = np.zeros((2, dim), np.int64)
                if vectors:
                    low = values.min(axis=0)
                    width = (values.max(axis=0) - low) // CELLS + 1
                own = np.arange(len(ids)) % parts if vectors else ids % blocks
                for k in np.unique(own):
                    part = values[own == k]
                    exact = _narrow(part)
                    codes = ((part - low) // width).astype(np.uint8) if vectors else part[:0]
                    packed = (vectors, ids[own == k].tobytes(), dim, exact.tobytes(),
                              exact.itemsize, codes.tobytes(), low.tobytes(), width.tobytes())
                    cells = (range(k, blocks * parts, parts) if vectors
                             else range(k * parts, (k + 1) * parts))
                    rows += [(int(cell), *packed) for cell in cells]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 9, (
                    pa.int32(), pa.bool_(), pa.binary(), pa.int32(), pa.binary(), pa.int32(),
                    pa.binary(), pa.binary(), pa.binary()))], names=_FIELDS[::2])

    return run


class _Search:
    """The best ``k`` results so far of queries with vectors of one length."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.scores = np.zeros((len(ids), k), np.int64)
        self.found = np.zeros((len(ids), k), np.int64)
        self.filled = np.zeros(len(ids), np.int64)

    def floors(self, a: int, b: int) -> np.ndarray:
        """Per query, a bound must reach this score to matter."""
        last = np.nextafter(self.scores[a:b, -1].astype(float), -np.inf)
        return np.where(self.filled[a:b] == self.k, last, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Takes in exact scores; equal ones go to the smaller id."""
        touched = np.unique(query)
        held = np.repeat(touched, self.filled[touched])
        kept = np.arange(self.k) < self.filled[touched][:, None]
        query = np.concatenate([held, query])
        ids = np.concatenate([self.found[touched][kept], ids])
        scores = np.concatenate([self.scores[touched][kept], scores])
        order = np.lexsort((ids, ~scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.found[query[best], rank[best]] = ids[best]
        self.scores[query[best], rank[best]] = scores[best]
        self.filled[touched] = np.minimum(self.k, np.bincount(query)[touched])

    def scan(self, ids: np.ndarray, exact: np.ndarray, codes: np.ndarray, low: np.ndarray,
             width: np.ndarray) -> None:
        """Bounds all scores by the cells, then reads exact vectors until no bound is left."""
        dim = min(exact.shape[1], self.queries.shape[1])
        half = (width[:dim] - 1) / 2
        middle = low[:dim] + codes[:, :dim] * width[:dim].astype(float) + half
        reach = half + np.abs(middle).max(axis=0, initial=0)
        for a in range(0, len(self.ids), QUERY_TILE):
            b = min(a + QUERY_TILE, len(self.ids))
            queries = self.queries[a:b, :dim].astype(float)
            # The last term covers what rounding may add up to.
            spare = np.abs(queries) @ (half + reach * (dim + 8) * 2.0 ** -51)
            bound = queries @ middle.T + spare[:, None]
            bound[self.ids[a:b][:, None] == ids] = -np.inf
            if len(ids) > self.k and (self.filled[a:b] < self.k).any():
                first = np.argpartition(bound, -self.k, axis=1)[:, -self.k:]
                query = np.repeat(np.arange(b - a), self.k)
                self.read(a, query, first.ravel(), bound[query, first.ravel()], ids, exact, dim)
                bound[query, first.ravel()] = -np.inf
            query, at = np.nonzero(bound >= np.maximum(self.floors(a, b), -1e300)[:, None])
            bound = bound[query, at]
            order = np.lexsort((-bound, query))
            query, at, bound = query[order], at[order], bound[order]
            rank, width_read = np.arange(len(query)) - np.searchsorted(query, query), self.k
            while len(query):
                now = rank < width_read
                self.read(a, query[now], at[now], bound[now], ids, exact, dim)
                left = ~now & (bound >= self.floors(a, b)[query])
                query, at, bound, rank = query[left], at[left], bound[left], rank[left]
                width_read *= 2

    def read(self, a: int, query: np.ndarray, at: np.ndarray, bound: np.ndarray,
             ids: np.ndarray, exact: np.ndarray, dim: int) -> None:
        """Exact scores of pairs of a query (counted from ``a``) and a vector."""
        real = bound > -np.inf
        query, at = query[real] + a, at[real]
        scores = [np.einsum("ij,ij->i", self.queries[query[i:i + READ_ROWS], :dim],
                            exact[at[i:i + READ_ROWS], :dim], dtype=np.int64)
                  for i in range(0, len(query), READ_ROWS)]
        if scores:
            self.add(query, ids[at], np.concatenate(scores))


def _scan(k: int):
    """Searches each block of queries in the vectors that follow it."""
    def results(searches: list[_Search]) -> Iterator[pa.RecordBatch]:
        for s in searches:
            filled = np.arange(k) < s.filled[:, None]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(s.ids, s.filled)), pa.array(s.found[filled]),
                 pa.array(s.scores[filled])], names=["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, searches = None, {}, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["cell"] != cell:
                    yield from results(searches)
                    cell, waiting, searches = row["cell"], {}, []
                ids = np.frombuffer(row["ids"], np.int64)
                exact = np.frombuffer(row["exact"], f"i{row['item']}").reshape(len(ids), row["dim"])
                if not row["vectors"]:
                    waiting.setdefault(row["dim"], []).append((ids, exact))
                    continue
                if waiting:
                    searches = [_Search(*(np.concatenate(x) for x in zip(*found)), k)
                                for found in waiting.values()]
                    waiting = {}
                for search in searches:
                    search.scan(ids, exact, np.frombuffer(row["codes"], np.uint8).reshape(
                        exact.shape), *(np.frombuffer(row[n], np.int64) for n in ("low", "width")))
        yield from results(searches)

    return run


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``vec_id`` (integer) and ``vector`` (array of whole
    numbers whose products fit 64 bits). Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; equal scores rank by ``vec_id``. A query never
    finds vectors of its own id.

    Rows without ``vec_id``, and vectors that are NULL or hold a NULL, take no
    part. A shorter vector counts as filled up with zeros. Vectors that repeat a
    ``vec_id`` are results of their own; of such queries the smallest counts.
    Where fewer than ``k`` vectors exist, all are returned; empty tables give no
    rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("vector").cast("array<long>").alias("vector"))
                .where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())))

    vectors = usable(vectors)
    queries = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    parts = min(PARTS, max(1, -(-vectors.count() // PART_VECTORS)))
    packed = (queries.mapInArrow(_pack(False, blocks, parts), _PACKED)
              .unionByName(vectors.mapInArrow(_pack(True, blocks, parts), _PACKED)))
    found = (packed.repartitionById(blocks * parts, "cell").sortWithinPartitions("cell", "vectors")
             .mapInArrow(_scan(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
