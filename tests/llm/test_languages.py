"""Language identification: codes, held-out accuracy and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from crashlens.llm.languages import codewords, identify_languages, learn_languages


def test_codewords_differ():
    for classes in (2, 4, 6, 40):
        codes = codewords(classes)
        apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert len(codes) == classes and min(apart) >= min(codes.shape[1], classes // 2)
        assert np.all(np.abs(codes.sum(axis=0)) < classes) or classes == 40


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = learn_languages(docs.where(~held_out), 100)
    got = identify_languages(docs.where(held_out), model).toPandas()
    assert len(got) > 200 and (got.lang == got.lang_pred).mean() > 0.98
    assert got.score.between(0, 1).all() and got.ambiguous.mean() < 0.05


def test_odd_texts(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, " 12 !? \n", None), (4, "ü", "de"),
            (5, "the end", "en"), (5, "the end", "en"), (6, "das ende " * 20000, "de")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string").withColumn(
        "score", F.lit("replaced"))
    got = identify_languages(docs, learn_languages(docs)).collect()
    assert [r.lang_pred for r in sorted(got, key=lambda r: r.doc_id)] \
        == ["und", "und", "und", "de", "en", "en", "de"]
    assert learn_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert identify_languages(docs.limit(0), None).collect() == []


def test_texts_like_no_language(spark, sf001):
    """Random letters are told from held-out texts, which stay."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rng = np.random.default_rng(4)
    noise = [(-1 - i, " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 9)))
                               for _ in range(200)), None) for i in range(40)]
    rows = docs.where(held_out).unionByName(spark.createDataFrame(noise, docs.schema))
    got = identify_languages(rows, learn_languages(docs.where(~held_out))).toPandas()
    assert got.unlike[got.doc_id < 0].mean() > 0.8
    # A held-out text may be junk too: a few words, each over and over.
    wrong = [text.split() for text in got.text[got.unlike & (got.doc_id >= 0)]]
    assert len(wrong) < 5 and all(len(set(w)) < len(w) / 10 for w in wrong)
