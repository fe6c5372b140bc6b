"""Learned scores: accuracy on documents kept from training, and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from crashlens.llm.quality import CHUNK, WIDTH, chunks, learn_quality, score_quality
from crashlens.llm.toxicity import (
    first_copies, fit_grades, fit_toxicity, grade_toxicity, learn_toxicity)

ODD = [(1, None), (2, ""), (3, " "), (4, "x"), (4, "x"), (5, "word " * 50000)]


def test_chunks_cover_every_byte():
    span = CHUNK + WIDTH - 1
    for size in (0, 1, WIDTH, span - 1, span, span + 1, 5 * CHUNK + 3):
        text = "".join(chr(33 + i % 90) for i in range(size))
        parts, row = chunks(pa.array(["ab", text]))
        own = parts[row == 1].tobytes()
        grams = {text[i:i + WIDTH].encode() for i in range(max(0, size - WIDTH + 1))}
        assert all(g in own for g in grams) and len(parts) <= 2 + size // CHUNK + 1


def test_thresholds_are_ordered():
    rng = np.random.default_rng(0)
    present = rng.integers(0, 2, (300, 6)).astype(np.float32)
    weights, thresholds = fit_grades(present, np.minimum(3, present[:, :3].sum(axis=1).astype(int)))
    assert (np.diff(thresholds) > 0).all() and weights[:3].min() > weights[3:].max()


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labelled = docs.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    toxic = grade_toxicity(labelled.where(held_out).withColumnRenamed("toxic", "label"),
                           learn_toxicity(labelled.where(~held_out))).toPandas()
    assert toxic.toxic[toxic.label == 1].mean() > 0.9
    assert toxic.toxic[toxic.label == 0].mean() < 0.05
    found = score_quality(labelled.where(held_out), learn_quality(labelled.where(~held_out), 300))
    good = found.groupBy("quality").agg(F.avg("score")).collect()
    means = dict(map(tuple, good))
    assert means[1] > means[0] + 0.5


def test_rare_toxic_words():
    """200 toxic words, each in one of 200 toxic texts; made-up syllables, not real words."""
    rng = random.Random(2)
    usual = [f"{a}{b}{i:x}{c}" for i, (a, b, c) in enumerate(
        rng.choices("bcdfgklmnprst", k=3) for _ in range(3000))]
    toxic = ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=7)) for _ in range(200)]
    texts = []
    for i in range(6000):
        words = rng.choices(usual, [1 / (k + 5) for k in range(3000)], k=rng.randrange(20, 80))
        texts.append(" ".join(words + [rng.choice(toxic)] * (i % 2)))
    label = np.arange(6000) % 2 == 1
    model = fit_toxicity(pa.array(texts[:4000]), label[:4000])
    found = (model.passed(pa.array(texts[4000:])) >= 0.5).any(axis=1)
    assert found[label[4000:]].mean() > 0.8 and found[~label[4000:]].mean() < 0.05


def test_near_copies_are_recognised():
    rng = random.Random(7)
    base = [f"w{rng.randrange(900)}" for _ in range(200)]
    copies = [" ".join(base[:k] + ["changed"] + base[k:]) for k in range(0, 200, 20)]
    texts = [" ".join(base), None, *copies, "a b", "", "a b", " ".join(reversed(base))]
    assert np.flatnonzero(first_copies(pa.array(texts))).tolist() == [0, 1, 12, 13, 15]


def test_odd_texts(spark):
    docs = spark.createDataFrame(ODD, "doc_id int, text string")
    labelled = docs.withColumn("toxic", F.col("doc_id") % 2).withColumn("quality", F.lit(None))
    toxic = grade_toxicity(docs, learn_toxicity(labelled)).collect()
    assert len(toxic) == 6 and all(r.severity == 0 for r in toxic if r.doc_id < 4)
    assert learn_quality(labelled) is None and learn_toxicity(labelled.limit(0)) is None
    assert {r.score for r in score_quality(docs, None).collect()} == {0.5}
    model = learn_quality(labelled.withColumn("quality", F.col("toxic")))
    assert all(0 <= r.score <= 1 for r in score_quality(docs, model).collect())
    assert score_quality(docs.limit(0), model).collect() == []
