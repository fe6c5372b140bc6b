"""Benchmark items in documents: exact and near copies are found, others are not."""

from __future__ import annotations

import random
from collections import Counter

from crashlens.llm.decontamination import RADIUS, ItemIndex, find_benchmark_items, simhash


def invented_text(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_every_fingerprint_within_the_radius_is_returned():
    rng = random.Random(5)
    index = ItemIndex([(i, invented_text(rng, 20)) for i in range(50)], 5)
    for i, fingerprint in enumerate(index.prints):
        for bits in (0, 1, RADIUS):
            changed = fingerprint
            for b in rng.sample(range(64), bits):
                changed ^= 1 << b
            assert i in index.within_radius(changed)
    assert simhash(ItemIndex([(1, "a b c d e")], 5).known) == ItemIndex([(1, "A b c d E")], 5).prints[0]


def test_finds_what_brute_force_finds(spark):
    rng = random.Random(6)
    items = [(i, invented_text(rng, rng.choice([6, 15, 60]))) for i in range(40)]
    docs = []
    for doc in range(200):
        parts = [invented_text(rng, rng.randrange(60))]
        if rng.random() < 0.4:
            words = rng.choice(items)[1].split()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = "changed"
            parts += [" ".join(words).upper(), invented_text(rng, 9)]
        docs.append((doc, "\n".join(parts)))

    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    want = {}
    for doc, text in docs:
        words = text.lower().split()
        for item, other in items:
            target = shingles(other.split())
            size = len(other.split())
            for start in range(1 - size, len(words)):
                own = shingles(words[max(0, start):start + size])
                common = sum((own & target).values())
                found = common / (sum(own.values()) + sum(target.values()) - common)
                if found >= 0.8:
                    want[doc, item] = max(found, want.get((doc, item), 0))
    got = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.similarity for r in got.collect()} == want
    assert len(want) > 30


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b c"), (4, "x a b c d e f")],
                                 "doc_id int, text string")
    items = spark.createDataFrame([(1, None), (2, ""), (3, "a b c"), (4, "a b c d e f"),
                                   (4, "a b c d e f"), (None, "a b c d e f")],
                                  "item_id int, text string")
    assert sorted(map(tuple, find_benchmark_items(docs, items).collect())) == [
        (3, 3, 0, 3, 1.0), (4, 3, 1, 3, 1.0), (4, 4, 1, 6, 1.0)]
    assert find_benchmark_items(docs.limit(0), items).collect() == []
    assert find_benchmark_items(docs, items.limit(0)).collect() == []
