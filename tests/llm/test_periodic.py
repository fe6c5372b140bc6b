"""Periodic runs against trying every period on small invented texts."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from crashlens.llm.periodic import periodic_runs, shortest_pair, summarise_runs


def brute_force(text, min_words, min_periods):
    w = re.findall("[^\x20\x09-\x0D]+", text or "")
    stretches = {}
    for p in range(1, len(w) // min_periods + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            length = j - i + p
            if j > i and length >= max(min_words, min_periods * p):
                stretches.setdefault((i, length), p)
            i = j + 1
    runs = sorted((s, n, p) for (s, n), p in stretches.items())
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(x for i, x in enumerate(w) if i not in gone)


def invented_texts(seed):
    rng = random.Random(seed)
    out = [None, "", " \n", "one", "a " * 500, "a b " * 300 + "a", "b " + "a " * 40 + "a\x00",
           "x " * 23, "x " * 24, "z " + "p q r s t u v w " * 3 + "p", "ab a " * 12 + "ab ab " * 12]
    for _ in range(150):
        w = []
        for _ in range(rng.randrange(1, 7)):
            unit = [rng.choice("abcde") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 20]))]
            w += (unit * rng.randrange(1, 12))[rng.randrange(3):]
            w += [str(rng.randrange(90)) for _ in range(rng.randrange(12))]
        if rng.random() < 0.5:
            w += w[len(w) // 3:]
        out.append(rng.choice([" ", "\n", " \t"]).join(w))
    return out


def check(spark, texts, *limits):
    rows = list(enumerate(texts))
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3),
                        *limits)
    assert {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed_text) for r in got.collect()} \
        == {i: brute_force(t, *limits) for i, t in rows}


def test_shortest_pair():
    assert shortest_pair(24, 3) == 16
    assert shortest_pair(9, 3) == 6


def test_matches_every_period(spark):
    check(spark, invented_texts(1), 24, 3)
    check(spark, invented_texts(2), 9, 3)
    check(spark, invented_texts(3), 12, 4)


def test_very_long_texts(spark):
    n = 200_000
    rows = [(1, "na " * n), (2, " ".join(f"{i % 7_001}" for i in range(n)))]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id")
    assert [[tuple(x) for x in r.runs] for r in got.collect()] \
        == [[(0, n, 1)], [(0, n, 7_001)]]


def test_odd_tables(spark):
    columns = "text string, runs string, collapsed_text long, __id long"
    assert periodic_runs(spark.createDataFrame([], columns)).collect() == []
    got = periodic_runs(spark.createDataFrame([("a " * 30, "x", 1, None)] * 2, columns)).collect()
    assert [(r["__id"], tuple(r.runs[0]), r.collapsed_text) for r in got] == [
        (None, (0, 30, 1), "a")] * 2


def test_summary(spark):
    texts = ["x y " * 12 + "- " + "a b c d e " * 10 + "f " + "g h " * 20, "plain", None]
    rows = periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: r for r in summarise_runs(rows).collect()}
    assert tuple(got[0])[1:6] == (3, 76, 40, 2, 20000)
    assert got[0].runs_sha256 == sha256(b"0,24,2\n25,50,5\n76,40,2\n").hexdigest()
    assert got[0].collapsed_sha256 == sha256(b"x y - a b c d e f g h").hexdigest()
    assert tuple(got[1])[1:7] == (0, None, None, None, None, sha256(b"").hexdigest())
    assert got[2].collapsed_sha256 == sha256(b"").hexdigest()
