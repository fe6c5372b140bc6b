"""Runs of periodically repeated words inside single texts.

A stretch of a text is a run if the words one period apart are equal and no
neighbouring word continues it. Two places of a text at which the same words
begin form a maximal pair if the words before them differ, and so do the words
after the common stretch. A maximal pair that lies closer together than it
reaches is a run, from the first place to the end of the common stretch; so runs
are read from the pairs, without trying periods or extending anything.

Pairs come from the tree of common prefixes: suffixes are sorted by prefix
doubling, and the tree is walked from its deepest intervals upwards. Every
interval lists its places with the words to their left. Only neighbouring places with different
left words can pair up within reach, since close occurrences of one
stretch lie evenly spaced. Intervals shorter than any run allows, or with one
left word only, hold no such pair; most texts have no others and are never sorted.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import with_fields
from crashlens.llm.words import Words, split_words, text_slices, window_hashes, window_starts


def shortest_pair(min_words: int, min_periods: int) -> int:
    """The fewest words that both places of a run's maximal pair have in common."""
    return min(max(min_words - p, (min_periods - 1) * p) for p in range(1, min_words + 1))


def _suspects(words: Words, size: int) -> np.ndarray:
    """Places whose next ``size`` words also follow another left word in the same text."""
    at = np.flatnonzero(window_starts(words.first, size))
    row = np.searchsorted(words.first, at, "right") - 1
    hashes = window_hashes(words.hash, size)[at] ^ window_hashes(row.astype(np.uint64), 1)
    if not len(at):
        return at
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)]
    if not len(order):
        return order
    at, same = at[order], np.diff(hashes[order]) == 0
    left = np.where(np.isin(at, words.first), np.uint64(0), words.hash[at - 1])
    group = np.append(0, np.cumsum(~same))
    mixed = np.zeros(group[-1] + 1, dtype=bool)
    mixed[group[1:][same & (left[1:] != left[:-1])]] = True
    return np.sort(at[mixed[group]])


class _Prefixes:
    """Order and common lengths of all suffixes of one text."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        ranks = np.append(np.unique(codes, return_inverse=True)[1] + 1, 0)
        self.levels, step = [ranks], 1
        while ranks.max() < self.size:
            after = np.zeros(self.size + 1, np.int64)
            after[:max(0, self.size - step)] = ranks[step:self.size]
            pairs = ranks[:-1] * (self.size + 1) + after[:-1]
            ranks = np.append(np.unique(pairs, return_inverse=True)[1] + 1, 0)
            self.levels.append(ranks)
            step *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from ``a`` and from ``b`` on."""
        out = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            x, y = a + out, b + out
            inside = np.maximum(x, y) + (1 << level) <= self.size
            x, y = np.minimum(x, self.size), np.minimum(y, self.size)
            out += np.where(inside & (self.levels[level][x] == self.levels[level][y]),
                            1 << level, 0)
        return out


def _maximal_pairs(places: list[int], common: list[int], left: list[int], shortest: int,
                   min_periods: int) -> list[tuple[int, int, int]]:
    """``(first, second, common words)`` of maximal pairs within reach.

    ``places`` are in suffix order, ``common`` belongs to neighbours there, and
    ``left`` numbers the words before the places.
    """
    found = []

    def merge(one: list, two: list, depth: int) -> list:
        """Both lists of (place, left word) as one; looks at the neighbours this makes."""
        if len(one) < len(two):
            one, two = two, one
        reach = depth // (min_periods - 1)
        for item in two:
            at = bisect_left(one, item)
            for other in one[max(0, at - 1):at + 1]:
                if other[1] != item[1] and abs(other[0] - item[0]) <= reach:
                    found.append((min(other[0], item[0]), max(other[0], item[0]), depth))
        for item in two:
            insort(one, item)
        return one

    # Open intervals, outermost first: their depth and their places so far.
    depths, lists = [0], [[]]
    for k, place in enumerate(places):
        upto = common[k] if k < len(common) else 0
        current = [(place, left[k])]
        if upto > depths[-1]:
            depths.append(upto)
            lists.append(current)
            continue
        lists[-1] = merge(lists[-1], current, depths[-1]) if depths[-1] >= shortest else []
        while depths[-1] > upto:
            depth, inner = depths.pop(), lists.pop()
            if upto > depths[-1]:
                depths.append(upto)
                lists.append(inner)
            elif depths[-1] >= shortest:
                lists[-1] = merge(lists[-1], inner, depths[-1])
    return found


def find_runs(hashes: np.ndarray, suspects: np.ndarray, min_words: int, min_periods: int
              ) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of one text, in order."""
    shortest = shortest_pair(min_words, min_periods)
    prefixes = _Prefixes(hashes)
    places = suspects[np.argsort(prefixes.levels[-1][suspects])]
    common = prefixes.common(places[:-1], places[1:])
    left = np.where(places > 0, prefixes.levels[0][places - 1], 0)
    periods: dict[tuple[int, int], int] = {}
    for a, b, depth in _maximal_pairs(places.tolist(), common.tolist(), left.tolist(), shortest,
                                      min_periods):
        stretch = a, depth + b - a
        if stretch[1] >= max(min_words, min_periods * (b - a)):
            periods[stretch] = min(b - a, periods.get(stretch, b - a))
    return sorted((start, length, period) for (start, length), period in periods.items())


def periodic_runs(docs: DataFrame, min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """Documents with their periodic runs, and their words with every run cut to one period.

    ``docs`` has ``text``. A run has at least ``min_words`` words and
    ``min_periods`` (three or more) times its smallest period. All columns are
    kept, and two are added (replacing columns of those names): ``runs``, an array of ``start``
    (word number from 0), ``length`` and ``period`` in this order, and
    ``collapsed_text``. It leaves out the words that any run contains after its
    first period, and joins the others by one space.

    NULL and empty texts have no runs and an empty ``collapsed_text``; repeated
    rows are treated alike; an empty table gives no rows.
    """
    docs = docs.drop("runs", "collapsed_text")
    size = shortest_pair(min_words, min_periods)
    kinds = [pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])),
             pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part["text"])
                suspects = _suspects(words, size)
                bounds = np.searchsorted(suspects, words.first)
                found, texts = [], []
                for i, text in enumerate(part["text"].to_pylist()):
                    kept, runs = (text or "").encode().split(), []
                    if bounds[i] < bounds[i + 1]:
                        a, b = words.first[i], words.first[i + 1]
                        runs = find_runs(words.hash[a:b], suspects[bounds[i]:bounds[i + 1]] - a,
                                         min_words, min_periods)
                        edges = np.zeros(b - a + 1, np.int64)
                        for start, length, period in runs:
                            edges[start + period] += 1
                            edges[start + length] -= 1
                        gone = np.cumsum(edges) > 0
                        kept = [w for w, g in zip(kept, gone.tolist()) if not g]
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    texts.append(b" ".join(kept).decode())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, kinds[0]), pa.array(texts, kinds[1])],
                    names=[*part.schema.names, "runs", "collapsed_text"])

    return docs.mapInArrow(run, with_fields(
        docs.schema, "runs array<struct<start:long,length:long,period:long>>, "
                     "collapsed_text string"))


def summarise_runs(runs: DataFrame) -> DataFrame:
    """Per document, its number of runs, its strongest one, and digests to compare results by.

    ``runs`` is a result of :func:`periodic_runs` with ``doc_id``. The strongest
    run has the most periods (``exponent_milli`` in thousandths, rounded down);
    ties go to the smaller start, then period. Without runs these four columns
    are NULL. ``runs_sha256`` covers a line ``start,length,period`` per run.
    """
    first = F.get("runs", F.lit(0))
    # Products tell close ratios apart exactly; on a tie the earlier run stays.
    best = F.reduce("runs", first, lambda b, r: F.when(
        r["length"] * b["period"] > b["length"] * r["period"], r).otherwise(b))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n"))))
    return runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("b"),
                       F.sha2(text.cast("binary"), 256).alias("runs_sha256"),
                       F.sha2(F.col("collapsed_text").cast("binary"), 256)
                       .alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "b.start", "b.length", "b.period",
        F.expr("b.length * 1000 div b.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
