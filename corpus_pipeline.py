"""Turns raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir) that works on everything
its predecessor kept. Its result is written before the next stage reads it, so
a lost executor costs one stage at most. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import find_benchmark_items
from crashlens.llm.languages import UNDETERMINED, identify_languages, learn_languages
from crashlens.llm.packing import pack_sequences
from crashlens.llm.queries import default_tokenizer
from crashlens.llm.similar_sets import similar_groups
from crashlens.llm.substrings import remove_repeated_passages
from crashlens.session import stored

#: Shorter benchmark items occur in harmless texts by chance.
LEAST_WORDS = 5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no language: without a letter, or unlike every recorded language.

    The others get their predicted language in ``lang`` where none is recorded.
    If no document has one, all that hold a letter stay as they are.
    """
    found = identify_languages(docs, learn_languages(docs))
    predicted = F.nullif(F.col("lang_pred"), F.lit(UNDETERMINED))
    return (found.where(F.col("text").rlike(r"\p{L}") & ~F.col("unlike"))
            .withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns))


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    copies = similar_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 words that an earlier document holds; drops what is left empty.

    Texts without such a passage stay as they are.
    """
    cleaned = remove_repeated_passages(docs, min_words=50).where("n_removed < n_words")
    cut = F.col("n_removed") > 0
    text = F.when(cut, F.col("kept_text")).otherwise(F.col("text"))
    return cleaned.withColumn("text", text).withColumn(
        "n_chars", F.when(cut, F.char_length("text")).otherwise(F.col("n_chars"))
        .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark table.

    A few words that happen to be an item prove nothing inside a longer text, so
    items under ``LEAST_WORDS`` words only count as the whole document.
    """
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    items = find_benchmark_items(docs, benchmark)
    leaks = items.where(F.col("n_words") >= LEAST_WORDS).select("doc_id").distinct()
    whole = (items.where(F.col("n_words") < LEAST_WORDS).join(docs.select("doc_id", "text"), "doc_id")
             .where(F.size(F.split(F.trim("text"), r"\s+")) == F.col("n_words")).select("doc_id"))
    return docs.join(leaks.union(whole), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 1024 tokens."""
    return pack_sequences(docs, default_tokenizer(), keep_ids=True)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate groups", one_per_group),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("sequence packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
