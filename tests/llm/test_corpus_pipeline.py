"""The corpus pipeline returns sequences that hold the texts it kept."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

import corpus_pipeline

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_sequences_decode_to_the_kept_texts(spark, tmp_path):
    if not os.path.exists(TOKENIZER):
        pytest.skip("no tokenizer files on this machine")
    from tokenizers import Tokenizer

    rng = random.Random(6)
    words = ["road", "crash", "the", "driver", "light", "rain", "was", "a", "truck", "slow"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(20, 1500))) for _ in range(30)]
    rows = [(n, text, "en", "test", len(text)) for n, text in enumerate([*texts, texts[0], "123"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    item = " ".join(f"question{n}" for n in range(40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    sequences = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        sequences[r.sequence_id].append(r)
    pieces = {}
    for parts in sequences.values():
        ids = []
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == len(ids)
            ids += r.ids
            pieces[r.doc_id, r.piece] = ids[r.offset:r.offset + r.length]
        assert len(ids) <= 1024
    whole = defaultdict(list)
    for (doc, _), ids in sorted(pieces.items()):
        whole[doc] += ids
    decode = Tokenizer.from_file(TOKENIZER).decode
    assert {doc: decode(ids[:-1]) for doc, ids in whole.items()} == dict(enumerate(texts))


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def stage(spark, tmp_path, name, rows):
    """The rows that a stage keeps, in order."""
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    return sorted(map(tuple, kept.collect()), key=str)


def test_documents_without_recorded_languages_stay(spark, tmp_path):
    rows = [(i, f"the road was slow {i}", None, "s", 20) for i in range(50)]
    odd = [(60, None, None, None, None), (61, "", None, "s", 0), (62, "12 !", None, "s", 4)]
    assert stage(spark, tmp_path, "language identification", rows + odd) == sorted(rows, key=str)


def test_stages_on_odd_tables(spark, tmp_path):
    item = " ".join(f"question{n}" for n in range(40))
    spark.createDataFrame([(1, item), (2, "slow road"), (3, None)], "item_id long, text string"
                          ).write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, "a slow road", "en", "s", 11),
            (4, " slow  road", "en", "s", 11), (5, f"so: {item}.", "en", "s", 500)]
    assert [r[0] for r in stage(spark, tmp_path, "benchmark decontamination", rows)] == [1, 2, 3]
    assert [r[0] for r in stage(spark, tmp_path, "near-duplicate groups", rows + [rows[4]])] \
        == [1, 2, 3, 4, 5, 5]
    assert [r[0] for r in stage(spark, tmp_path, "repeated passages", rows)] == [3, 4, 5]
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, tmp_path, name, []) == []
