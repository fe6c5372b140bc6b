"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that write tables (reports, quarantines, stream sinks and their
progress) need a folder every executor can reach. The cluster names one in
``spark.checkpoint.dir``; this module reads it from the session. Only a
local-mode session without that setting gets a fresh temporary folder, so
tests and laptops work unchanged while a cluster never writes to a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local mode if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="crashlens-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below the shared folder, one per call."""
    return f"{shared_dir(spark)}/crashlens/{purpose}/{uuid.uuid4().hex}"


def cluster_settings(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Session settings these jobs are designed around, for large clusters.

    Adaptive execution re-plans joins from measured sizes, coalesces small
    shuffle partitions and splits skewed ones; the RocksDB state store keeps
    streaming state (every version key seen) off the JVM heap. Pass them to
    ``SparkSession.builder.config`` or ``spark-submit --conf``.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder below the shared one, and read back.

    It cuts lineage like a checkpoint, but computes the rows only once, keeps
    them columnar and survives lost executors. The folder stays until the
    owner of the shared folder clears it.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
