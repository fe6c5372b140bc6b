"""Streaming reads of crash-record tables and the trigger helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crashlens.schema import struct_of


def read_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int = 1,
                fmt: str = "parquet") -> DataFrame:
    """Streams the files arriving under ``path`` with ``table``'s known schema."""
    return (spark.readStream.schema(struct_of(table))
            .option("maxFilesPerTrigger", files_per_trigger).format(fmt).load(path))


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None
          ) -> StreamingQuery:
    """Starts a query with its checkpoint; by default it processes what is available and stops.

    ``trigger`` takes the keyword form of ``DataStreamWriter.trigger``, for
    example ``{"processingTime": "1 minute"}`` for a long-running query.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
