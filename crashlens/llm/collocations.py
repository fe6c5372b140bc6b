"""Phrases whose words occur together more often than their parts suggest.

Counting every phrase of a corpus exactly would hold all phrases that occur
once. Two passes avoid that:

* The first finds candidates with Misra-Gries summaries. Phrases are dealt into
  ranges by their hash, and one summary per range merges the counts of all
  tasks. It keeps more counters than the range's occurrences divided by the
  threshold, so no phrase that reaches the threshold can fall out.
* The second counts just the surviving phrases exactly. Tasks know them by a
  bit map of fixed size; in a larger corpus it lets more rare phrases pass,
  which costs time but changes no count.

Scores and selection then work on the frequent phrases alone, as joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.words import (WHITE, Words, run_hashes, split_words, text_bytes, text_slices,
                                 window_hashes, window_starts)
from crashlens.session import stored

#: Language of texts without one.
NO_LANGUAGE = "und"
#: Text bytes per hash range.
RANGE_BYTES = 1 << 24
#: Bits of the map of surviving phrases.
MAP_BITS = 1 << 28
#: Text bytes handled at once; phrases take many times the memory of their text.
SLICE_BYTES = 1 << 20
#: Occurrences that a task gathers before it passes their counts on.
HELD = 1 << 22
#: Surviving phrases whose counts and texts a task gathers.
HELD_TEXTS = 1 << 20
#: Counters that wait before a summary takes them in.
WAITING = 1 << 19

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True
_HALF, _LOW = np.uint64(32), np.uint64((1 << 32) - 1)


def _phrases(part: pa.RecordBatch, longest: int) -> tuple[Words, np.ndarray, list]:
    """Words, row of each word, and ``(first words, keys)`` of the phrases of each length.

    A phrase stays within one piece of a text; its key depends on the language.
    """
    words = split_words(part["text"], lower=True, white=WHITE | _BREAKS)
    names = part["lang"].dictionary_encode()
    data, at = text_bytes(names.dictionary)
    languages = run_hashes(data, at[:-1], at[1:])[names.indices.to_numpy()]
    rows = np.repeat(np.arange(len(part)), words.counts)
    hashes = words.hash + languages[rows]
    piece = np.cumsum(_BREAKS[words.data])[words.start]
    found = []
    for n in range(1, longest + 1):
        at = np.flatnonzero(window_starts(words.first, n))
        at = at[piece[at] == piece[at + n - 1]]
        found.append((at, window_hashes(hashes, n)[at]))
    return words, rows, found


def _placed(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each key in the upper half, 32 further bits of the key in the lower."""
    return ((keys >> _HALF) * np.uint64(ranges) & ~_LOW) | (keys & _LOW)


def _bit(placed: np.ndarray, size: int) -> np.ndarray:
    """The place of keys given by range in a bit map with ``size`` bits per range."""
    size = np.uint64(size)
    return (placed >> _HALF) * size + ((placed & _LOW) * size >> _HALF)


def _counted(longest: int, ranges: int):
    """Counts of each task's phrases by range, after a row with the number of occurrences."""
    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(held)
        held.clear()
        keys.sort()
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.diff(np.append(first, len(keys)))
        keys = keys[first]
        at = np.searchsorted(keys >> _HALF, np.arange(ranges + 1))
        low, rows = (keys & _LOW).astype(np.uint32), []
        for k in np.flatnonzero(np.diff(at)).tolist():
            own, times = low[at[k]:at[k + 1]], counts[at[k]:at[k + 1]]
            often = times > 1
            rows += [(k, int(times.sum()), b"", b"", b""),
                     (k, 0, own[~often].tobytes(), own[often].tobytes(),
                      times[often].astype(np.uint32).tobytes())]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), (
                pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
            names=["range", "mass", "once", "often", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                for _, keys in _phrases(part, longest)[2]:
                    held.append(_placed(keys, ranges))
                    size += len(keys)
                if size >= HELD:
                    yield packed(held)
                    size = 0
        if size:
            yield packed(held)

    return run


class Summary:
    """A Misra-Gries summary: no key that occurs ``threshold`` times falls out.

    ``mass`` is how many occurrences there will be in all.
    """

    def __init__(self, mass: int, threshold: int):
        self.capacity, self.threshold = mass // threshold + 1, threshold
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting, self.lost = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > max(self.capacity, WAITING):
            self.merge()

    def merge(self) -> None:
        """Adds what waits; if that is too much, lowers all counters until enough are free."""
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > self.capacity:
            excess = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.lost += excess
            keys, counts = keys[counts > excess], counts[counts > excess] - excess
        self.keys, self.counts, self.waiting = keys, counts, []

    def survivors(self) -> np.ndarray:
        """All keys that may occur ``threshold`` times."""
        self.merge()
        return self.keys[self.counts + self.lost >= self.threshold]


def _summarised(threshold: int, size: int):
    """The ``size`` bits of the map for each range, from rows that start with the occurrences."""
    def bits(number: int, summary: Summary) -> pa.RecordBatch:
        found = np.zeros(size, dtype=bool)
        found[_bit(summary.survivors().astype(np.uint64), size)] = True
        return pa.RecordBatch.from_pydict({"range": pa.array([number], pa.int32()),
                                           "bits": [np.packbits(found).tobytes()]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, mass, summary = None, 0, None
        for batch in batches:
            for k, more, once, often, times in zip(*(c.to_pylist() for c in batch.columns)):
                if k != number:
                    if number is not None:
                        yield bits(number, summary)
                    number, mass, summary = k, 0, None
                mass += more
                if not more:
                    summary = summary or Summary(mass, threshold)
                    once = np.frombuffer(once, np.uint32)
                    summary.add(once, np.ones(len(once), np.int64))
                    summary.add(np.frombuffer(often, np.uint32),
                                np.frombuffer(times, np.uint32).astype(np.int64))
        if number is not None:
            yield bits(number, summary)

    return run


def _texts(words: Words, first: np.ndarray, last: np.ndarray) -> list[bytes]:
    """The words from ``first`` to ``last`` of each phrase, joined by one space."""
    gap = words.end[words.end < len(words.data)]
    gap = gap[(WHITE | _BREAKS)[words.data[gap]]]
    data = words.data.copy()
    data[gap] = 0x20
    keep = ~(WHITE | _BREAKS)[words.data]
    keep[gap] = True
    place = np.cumsum(keep) - 1
    data = np.append(data[keep], np.uint8(0))
    start = place[words.start[first]]
    size = place[words.end[last] - 1] + 2 - start
    ends = np.cumsum(size)
    joined = data[np.arange(ends[-1]) + np.repeat(start - ends + size, size)]
    joined[ends - 1] = 0x0A
    return joined.tobytes().split(b"\n")[:-1]


def _recounted(longest: int, ranges: int, size: int, survivors):
    """Counts and texts of the surviving phrases, and each language's number of words."""
    schema = [("range", pa.int32()), ("lang", pa.string()), ("keys", pa.binary()),
              ("counts", pa.binary()), ("texts", pa.binary())]

    def packed(held: dict[str, list]) -> pa.RecordBatch:
        rows = []
        for lang, (total, keys, counts, texts) in held.items():
            rows.append((-1, lang, b"", np.int64(total).tobytes(), b""))
            at = np.searchsorted(_placed(keys, ranges) >> _HALF, np.arange(ranges + 1))
            rows += [(k, lang, keys[a:b].tobytes(), counts[a:b].tobytes(), b"\n".join(texts[a:b]))
                     for k, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())) if b > a]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, (_, t) in zip(zip(*rows), schema)],
                                          names=[n for n, _ in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(survivors.value, np.uint8)
        held: dict[str, list] = {}
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                words, rows, found = _phrases(part, longest)
                first = np.concatenate([at for at, _ in found])
                last = np.concatenate([at + n for n, (at, _) in enumerate(found)])
                keys = np.concatenate([keys for _, keys in found])
                bit = _bit(_placed(keys, ranges), size)
                passed = np.flatnonzero(known[bit >> np.uint64(3)]
                                        >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)
                                        & 1)
                keys, one, counts = np.unique(keys[passed], return_index=True, return_counts=True)
                one = passed[one]
                langs = part["lang"].dictionary_encode()
                codes = langs.indices.to_numpy()
                of_word, totals = codes[rows], np.bincount(codes, weights=words.counts)
                for code, lang in enumerate(langs.dictionary.to_pylist()):
                    own = np.flatnonzero(of_word[first[one]] == code)
                    state = held.setdefault(lang, [0, np.zeros(0, np.uint64),
                                                   np.zeros(0, np.int64), np.zeros(0, object)])
                    state[0] += int(totals[code])
                    if not len(own):
                        continue
                    at = np.minimum(np.searchsorted(state[1], keys[own]), max(0, len(state[1]) - 1))
                    old = state[1][at] == keys[own] if len(state[1]) else np.zeros(len(own), bool)
                    state[2][at[old]] += counts[own[old]]
                    new = own[~old]
                    if len(new):
                        texts = np.empty(len(new), object)
                        texts[:] = _texts(words, first[one[new]], last[one[new]])
                        merged = np.concatenate([state[1], keys[new]])
                        order = np.argsort(merged)
                        state[1:] = (merged[order],
                                     np.concatenate([state[2], counts[new]])[order],
                                     np.concatenate([state[3], texts])[order])
                if sum(len(s[1]) for s in held.values()) >= HELD_TEXTS:
                    yield packed(held)
                    held = {}
        if held:
            yield packed(held)

    return run


def _totals(threshold: int):
    """Sums the counts of one range and language; keeps what reaches the threshold."""
    def run(part: pa.Table) -> pa.Table:
        counts = np.frombuffer(b"".join(part["counts"].to_pylist()), np.int64)
        lang = part["lang"][0].as_py()
        if part["range"][0].as_py() < 0:
            return pa.table({"lang": [lang], "phrase": pa.array([None], pa.string()),
                             "n_words": pa.array([0], pa.int32()), "n": [int(counts.sum())]})
        keys = np.frombuffer(b"".join(part["keys"].to_pylist()), np.uint64)
        texts = b"\n".join(part["texts"].to_pylist()).split(b"\n")
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        sums = np.add.reduceat(counts[order], first)
        often = np.flatnonzero(sums >= threshold)
        phrases = [texts[i] for i in order[first[often]].tolist()]
        return pa.table({"lang": pa.array([lang] * len(often), pa.string()),
                         "phrase": pa.array([p.decode() for p in phrases], pa.string()),
                         "n_words": pa.array([p.count(b" ") + 1 for p in phrases], pa.int32()),
                         "n": sums[often]})

    return run


def frequent_phrases(docs: DataFrame, longest: int = 4, threshold: int = 30) -> DataFrame:
    """``(lang, phrase, n_words, n)``: all phrases that occur ``threshold`` times in a language.

    One further row per language has no phrase and counts all of its words. See
    :func:`collocations` for what ``docs`` holds and how words are told apart.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    volume = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = -(-volume // RANGE_BYTES) or 1
    size = max(8, MAP_BITS // ranges // 8 * 8)
    pieces = (docs.mapInArrow(_counted(longest, ranges), "range int, mass long, once binary, "
                                                         "often binary, times binary")
              .repartitionById(ranges, "range").sortWithinPartitions("range", F.desc("mass"))
              .mapInArrow(_summarised(threshold, size), "range int, bits binary").toArrow())
    # The map has MAP_BITS bits whatever the corpus holds.
    bits = np.zeros((ranges, size // 8), np.uint8)
    for number, piece in zip(pieces["range"].to_pylist(), pieces["bits"].to_pylist()):
        bits[number] = np.frombuffer(piece, np.uint8)
    survivors = docs.sparkSession.sparkContext.broadcast(bits.tobytes())
    return (docs.mapInArrow(_recounted(longest, ranges, size, survivors),
                            "range int, lang string, keys binary, counts binary, texts binary")
            .groupBy("range", "lang").applyInArrow(
                _totals(threshold), "lang string, phrase string, n_words int, n long"))


def collocations(docs: DataFrame, longest: int = 4, threshold: int = 30, top: int = 2000,
                 covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of every language by how firmly their words belong together.

    ``docs`` has ``text`` and ``lang``. A-Z is lower-cased; the characters
    ``.,;:!?`` and line breaks end a piece, spaces and tabs separate words, and
    phrases of 2 to ``longest`` words lie within a piece. Cut in two anywhere, a
    phrase of ``a`` occurrences whose parts have ``l`` and ``r`` scores
    ``floor(2000000 a / (l + r))``; its weakest cut counts, the first on ties.
    A phrase is left out if a longer frequent one contains it and has
    ``covered_percent`` of its occurrences.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score``. Ties rank by ``a``, then ``phrase``. NULL texts are
    empty, texts without ``lang`` form the language ``und``, repeated rows count again, and
    an empty table gives no rows.
    """
    counts = stored(frequent_phrases(docs, longest, threshold), "collocations")
    known = counts.where("phrase IS NOT NULL")
    phrases = known.where("n_words > 1")
    inner = F.expr("flatten(transform(sequence(2, n_words - 1), s -> transform("
                   "sequence(s, n_words), e -> "
                   "substring_index(substring_index(phrase, ' ', e), ' ', -s))))")
    covers = (phrases.where("n_words > 2").select("lang", "n", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("cover")))
    open_phrases = phrases.join(covers, ["lang", "phrase"], "left").where(
        F.col("cover").isNull() | (F.col("cover") * 100 < F.col("n") * covered_percent))

    cuts = open_phrases.select("lang", "phrase", F.col("n").alias("a"), "n_words",
                               F.explode(F.expr("sequence(1, n_words - 1)")).alias("k"))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "tail", F.expr("substring_index(phrase, ' ', k - n_words)"))
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
               .groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    words = counts.where("phrase IS NULL").select("lang", "n")
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
