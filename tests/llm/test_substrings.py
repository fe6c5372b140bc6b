"""Passage removal against a brute-force version on small invented texts."""

from __future__ import annotations

import random
import re

from crashlens.llm.substrings import level_sizes, remove_repeated_passages


def words_of(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, size):
    first = {}
    for doc, text in rows:
        w = words_of(text)
        for i in range(len(w) - size + 1):
            k = tuple(w[i:i + size])
            first[k] = min(first.get(k, doc), doc)
    out = {}
    for doc, text in rows:
        w = words_of(text)
        gone = set()
        for i in range(len(w) - size + 1):
            if first[tuple(w[i:i + size])] < doc:
                gone.update(range(i, i + size))
        out[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def invented_rows(seed=3):
    rng = random.Random(seed)
    vocabulary = ["ab", "c", "dé", "f g", "h,", "ij", "kl", "m n"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (12, 13, 14, 40, 90)]
    rows = []
    for doc in range(120):
        w = []
        for _ in range(rng.randrange(5)):
            w += rng.choice(passages) if rng.random() < 0.5 else [
                rng.choice(vocabulary) + str(rng.randrange(50)) for _ in range(rng.randrange(30))]
        rows.append((doc * 7 % 120, rng.choice([" ", "\n", "\t "]).join(w)))
    return rows + [(200, None), (201, ""), (202, " \n "), (203, "one"), (-5, " ".join(passages[3]))]


def test_level_sizes_double():
    assert level_sizes(13) == [7, 13]
    assert level_sizes(50) == [13, 25, 50]
    assert level_sizes(5) == [5]


def test_matches_brute_force(spark):
    rows = invented_rows()
    for size in (13, 5, 30):
        got = remove_repeated_passages(
            spark.createDataFrame(rows, "doc_id long, text string").repartition(5), size)
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got.collect()} \
            == brute_force(rows, size)


def test_words_that_end_in_nul_differ(spark):
    rows = [(i, " ".join([end] * 13)) for i, end in enumerate(("b", "a\0", "a", "a\0\0", "c\0"))]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.n_removed for r in got.collect()} == {0}


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, keys string")
    assert remove_repeated_passages(empty).collect() == []
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage, "x"), (2, passage, None), (None, passage, "y"), (3, passage * 2, "z")]
    got = remove_repeated_passages(spark.createDataFrame(
        rows, "doc_id int, text string, keys string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.keys) for r in got if r.keys) \
        == [(0, 20, 0, "y"), (1, 20, 0, "x"), (3, 39, 38, "z")]
