"""Phrase mining against plain counting on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from crashlens.llm import collocations as module
from crashlens.llm.collocations import Summary, collocations

COLUMNS = "doc_id long, text string, lang string"


def plain_counting(rows, longest, threshold, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words[lang] += 0
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        covered = {p[i:j] for p, a in often.items() for i in range(len(p))
                   for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        best = []
        for p, a in often.items():
            if p not in covered:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]],
                                             f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def invented_rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["Über", "A", "b\x00", "b", "x y", "-"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    fixed = ["new york", "As Soon As possible", "one two three four", "b\x00 b"]
    rows = []
    for doc in range(300):
        w = rng.choices(vocabulary, weights, k=rng.randrange(60))
        for _ in range(rng.randrange(4)):
            w.insert(rng.randrange(len(w) + 1), rng.choice(fixed))
        text = "".join(x + rng.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\n"]) for x in w)
        rows.append((doc, text[:-1], rng.choice(["en", "en", "de", None])))
    return rows + [(900, None, "fr"), (901, "", "en"), (902, " .", None), (903, "A a A a", "und")]


@pytest.mark.parametrize("range_bytes, map_bits, waiting", [(1 << 24, 1 << 16, 1 << 19),
                                                            (2000, 4096, 10)])
def test_matches_plain_counting(spark, monkeypatch, range_bytes, map_bits, waiting):
    monkeypatch.setattr(module, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(module, "MAP_BITS", map_bits)
    rows = invented_rows(waiting)
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    for top in (2000, 7):
        assert sorted(map(tuple, collocations(docs, 4, 12, top).collect())) \
            == plain_counting(rows, 4, 12, top)


def test_summary_keeps_every_frequent_key(monkeypatch):
    monkeypatch.setattr(module, "WAITING", 50)
    rng = np.random.default_rng(5)
    keys = np.concatenate([np.repeat(np.arange(40), 30), rng.integers(100, 9000, 20000)])
    rng.shuffle(keys)
    summary = Summary(len(keys), 30)
    for part in np.array_split(keys.astype(np.uint32), 300):
        summary.add(*np.unique(part, return_counts=True))
    survivors = summary.survivors()
    assert set(range(40)) <= set(survivors.tolist())
    assert len(survivors) <= summary.capacity < len(np.unique(keys)) / 10


def test_odd_tables(spark):
    assert collocations(spark.createDataFrame([], COLUMNS)).collect() == []
    rows = [(1, None, None), (2, "", "en")]
    assert collocations(spark.createDataFrame(rows, COLUMNS)).collect() == []
    rows = [("big deal. " * 40, None, "x", 3)] * 2
    got = collocations(spark.createDataFrame(rows, "text string, lang string, phrase string, n int"))
    assert [tuple(r) for r in got.collect()] == [("und", 1, "big deal", 80, 80, 80, 160, 1000000)]
