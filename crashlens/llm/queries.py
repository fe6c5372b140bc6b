"""The corpus operators applied to whole tables with production settings.

Every function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns the full result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (collocations, decontamination, embeddings, languages, nearest, packing,
                           pages, quality, similar_sets, substrings, toxicity)

#: Documents with at least this score count as good.
GOOD_QUALITY = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(parts: int, part: int):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left after passages of 13 words seen in earlier documents go."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeated_passages(docs, min_words=13).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the place and the similarity."""
    return decontamination.find_benchmark_items(_table(spark, data_dir, "documents"),
                                                _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 1024 tokens."""
    return packing.pack_sequences(_table(spark, data_dir, "documents"), default_tokenizer(),
                                  size=1024, end_id=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter is kept from training."""
    docs = _table(spark, data_dir, "documents")
    model = languages.learn_languages(docs.where(~_held_out(4, 2)))
    return languages.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document under 85 % overlap of four-word shingles."""
    return similar_sets.similar_groups(_table(spark, data_dir, "documents"), shingle_words=4,
                                       percent=85)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected toxicity grade of every document, and which ones are toxic."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs.join(labels, "doc_id"))
    return toxicity.grade_toxicity(docs, model).select("doc_id", "severity", "grade", "toxic")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_pages(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings under a cosine of at least 0.9."""
    return embeddings.similar_vectors(_table(spark, data_dir, "embeddings"), threshold=0.9)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a fifth is kept from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.learn_quality(docs.where(~_held_out(5, 0)).join(labels, "doc_id"))
    return quality.score_quality(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, by inner product of whole numbers.

    Components are multiplied by 64 and rounded down; vectors with a component
    that is no finite number are left out.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"),
                        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 64)))
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return nearest.exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 firmest phrases of every language, of those that occur 30 times."""
    return collocations.collocations(_table(spark, data_dir, "documents"), longest=4, threshold=30,
                                     top=2000)
