"""Similar groups against all pairs on small invented texts."""

from __future__ import annotations

import random
import re

import pytest

from crashlens.llm.similar_sets import similar_groups


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = ({tuple(w[i:i + size]) for i in range(len(w) - size + 1)}
                     if len(w) >= size else {tuple(w)} if w else set())
    group = {d: d for d in sets}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                group[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), find(d)) for d in docs}


def invented_rows(seed):
    rng = random.Random(seed)
    rows = []
    for family in range(25):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 3, 8, 30, 120, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            w = list(base)
            for _ in range(rng.randrange(max(1, len(w) // 20) + 1)):
                w[rng.randrange(len(w))] = rng.choice(["X", "y", "Ünd"])
            rows.append((len(rows) * 31 % 1009, " ".join(w).upper() if rng.random() < 0.2
                         else "\n".join(w)))
    return rows + [(2000, None), (2001, ""), (2002, " \t"), (2003, "a B c"), (2004, "A b C"),
                   (2005, "b"), (2006, "a\0"), (2007, "a"), (2008, "abcdefgh\0"), (2009, "abcdefgh")]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_matches_all_pairs(spark, size, percent):
    rows = invented_rows(size)
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3),
                         size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} \
        == brute_force(rows, size, percent)


def test_odd_tables(spark):
    columns = "doc_id long, text string, tiles string"
    assert similar_groups(spark.createDataFrame([], columns)).collect() == []
    rows = [(1, "a b", None), (1, "a b", "x"), (None, "a b", "x"), (3, None, "x")]
    got = similar_groups(spark.createDataFrame(rows, columns)).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 1), (1, 1, 1), (3, 0, 3), (None, 1, None)]
