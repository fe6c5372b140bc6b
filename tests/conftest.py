"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.schema import TABLE_TYPES


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[4]").appName("crashlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-test-"))
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    return f"{data_root}/odd"


def table(spark: SparkSession, name: str, rows: list[tuple], cols: list[str]) -> DataFrame:
    """A small table built by a test, with the known types of ``name``'s columns."""
    types = TABLE_TYPES[name]
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType()), True) for c in cols])
    return spark.createDataFrame(rows, schema)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(norm(v) for v in r) for r in rows)
