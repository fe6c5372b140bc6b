"""CSV scans and writers for crash-record exports and report files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.files import publish_file, remove_own_folder
from crashlens.sources.tables import apply_types

# Timestamps are written with microseconds so that a CSV round trip is exact.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def scan_csv(spark: SparkSession, path: str, types: Mapping[str, T.DataType] | None = None,
             **options: str) -> DataFrame:
    """Reads CSV files with a header line.

    Without ``types`` Spark infers column types from the data. With ``types``
    every column is read as text and the known columns are cast by name, never
    by position, so reordered or extra columns bind correctly, leading zeros
    in text columns survive and non-numeric text in numeric columns becomes
    NULL. An empty field reads as NULL; the text ``NA`` stays text.

    Files are split across tasks (line-based parsing). Pass
    ``multiLine="true"`` for exports whose quoted values contain line breaks;
    each file is then parsed by a single task.
    """
    reader = spark.read.option("header", "true").option("multiLine", "false")
    reader = reader.options(**options)
    if types is None:
        return reader.option("inferSchema", "true").csv(path)
    raw = reader.option("inferSchema", "false").csv(path)
    return apply_types(raw, types)


def _writer_options() -> dict[str, str]:
    """CSV with a header, fixed time formats, and values written with their outer spaces."""
    return {"header": "true", "timestampNTZFormat": TIMESTAMP_FORMAT,
            "timestampFormat": TIMESTAMP_FORMAT + "XXX",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_report(df: DataFrame, path: str, order_by: Sequence[str | Column] = ()) -> None:
    """Replaces ``path`` with exactly one CSV part file holding ``df`` and a header.

    The result is gathered into one partition first and then sorted, so the
    file order is the requested order (a sort below the single-partition
    shuffle would not survive it). Values with commas are quoted, and outer
    spaces are kept. An empty
    result still gives one file holding only the header.

    The report is written to a folder of its own beside ``path`` and takes the
    place of the old file by a rename. A failure at any point leaves the old
    report readable.
    """
    path = path.rstrip("/")
    staged = f"{path}.staging-{uuid.uuid4().hex}"
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    try:
        one.write.options(**_writer_options()).csv(staged)
    except Exception:
        remove_own_folder(df.sparkSession, staged)
        raise
    publish_file(df.sparkSession, staged, path)


def export_table(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Copies every row and column of ``df`` to CSV files with a header; returns how many rows.

    Files are written in parallel, one per partition, and outer spaces inside
    values are kept. ``single_file`` gathers the rows into one file instead,
    for small extracts meant for people.
    """
    written = Observation()
    out = (df.repartition(1) if single_file else df).observe(
        written, F.count(F.lit(1)).alias("rows"))
    out.write.options(**_writer_options()).mode("overwrite").csv(path)
    return written.get["rows"]


def csv_row_count(spark: SparkSession, path: str) -> DataFrame:
    """Number of data rows (header excluded) in the CSV files under ``path``."""
    return (spark.read.option("header", "true").option("multiLine", "true").csv(path)
            .agg(F.count(F.lit(1)).alias("row_count")))
