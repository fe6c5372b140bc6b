"""Packing: exact tokens, no overlap, no gap, and close to the fewest sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from crashlens.llm.packing import fullest, pack_sequences, plan_sequences

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_fullest_matches_all_subsets():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randrange(1, 30) for _ in range(rng.randrange(9))]
        room = rng.randrange(60)
        used = fullest(room, dict(Counter(lengths)))
        best = max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k)
                   if sum(c) <= room)
        assert sum(used) == best and not Counter(used) - Counter(lengths)


def test_plan_uses_every_piece():
    rng = random.Random(2)
    counts = {n: rng.randrange(1, 500) for n in rng.sample(range(1, 1025), 300)}
    plan = plan_sequences(counts, 1024)
    used = Counter()
    for times, lengths in plan:
        assert sum(lengths) <= 1024
        for n in lengths:
            used[n] += times
    assert used == counts
    # No two pieces of more than half a sequence fit together.
    least = max(-(-sum(n * c for n, c in counts.items()) // 1024),
                sum(c for n, c in counts.items() if n > 512))
    assert sum(t for t, _ in plan) <= 1.005 * least


def test_packs_exact_tokens(spark):
    if not os.path.exists(TOKENIZER):
        pytest.skip("no tokenizer files on this machine")
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["the", "Été,", "l'an", "x1", "\n\n", "  a", "don't", "  b", "ß"])
                      for _ in range(rng.randrange(80))) for _ in range(60)]
    end = "<|endoftext|>"
    texts += [end, f"a  {end}  b{end}{end}don{end}'t", f"{end[:5]}{end} {end[:-1]}", end[-6:]]
    rows = list(enumerate([None, "", " ", "a", *texts, " ".join(texts[:9])]))
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    got = pack_sequences(frame.repartition(4), TOKENIZER, size=64, keep_ids=True).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for doc, text in rows:
        pieces = sorted(docs[doc], key=lambda r: r.piece)
        ids = reference.encode(text or "", add_special_tokens=False).ids + [2]
        assert [i for r in pieces for i in r.ids] == ids
        assert len(pieces) == -(-len(ids) // 64)
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces])[:-1])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_sequences(frame.limit(0), TOKENIZER).collect() == []
