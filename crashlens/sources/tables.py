"""Open named crash-record tables lazily, with known columns typed by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.schema import TABLE_TYPES


def apply_types(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Casts each known column to its type by name; unknown columns pass through.

    Text that does not parse as the target type becomes NULL (``try_cast``),
    so a placeholder such as ``NA`` in a numeric column never raises, whatever
    the session's ANSI setting. Columns already of the right type are left
    alone, so a typed columnar table costs no extra expression.
    """
    current = dict(df.dtypes)
    exprs = []
    for name in df.columns:
        want = types.get(name)
        if want is None or current[name] == want.simpleString():
            exprs.append(F.col(name))
        else:
            exprs.append(F.col(name).try_cast(want).alias(name))
    return df.select(*exprs)


class CrashTables(Mapping[str, DataFrame]):
    """A name-to-DataFrame map that opens each table on first use.

    ``paths`` maps a table name to its location. ``fmt`` is the storage format
    (``csv`` with a header, ``parquet`` or any other Spark source). A table
    whose file is missing is only an error once it is used, so a batch that
    never touches ``endorsements`` does not need that export.
    """

    def __init__(self, spark: SparkSession, paths: Mapping[str, str], fmt: str = "csv",
                 options: Mapping[str, str] | None = None):
        self._spark = spark
        self._paths = dict(paths)
        self._fmt = fmt
        self._options = dict(options or {})
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, names: Iterable[str] | None = None,
                    fmt: str = "parquet") -> "CrashTables":
        """Tables stored as ``<folder>/<name>.<fmt>``, one entry per name."""
        names = list(names) if names is not None else list(TABLE_TYPES)
        folder = folder.rstrip("/")
        return cls(spark, {n: f"{folder}/{n}.{fmt}" for n in names}, fmt=fmt)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self._paths:
                raise KeyError(name)
            self._opened[name] = self._open(name, self._paths[name])
        return self._opened[name]

    def __iter__(self):
        return iter(self._paths)

    def __len__(self) -> int:
        return len(self._paths)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def _open(self, name: str, path: str) -> DataFrame:
        types = TABLE_TYPES.get(name, {})
        if self._fmt == "csv":
            from crashlens.sources.csv import scan_csv
            return scan_csv(self._spark, path, types=types, **self._options)
        reader = self._spark.read.format(self._fmt).options(**self._options)
        return apply_types(reader.load(path), types)


def load_tables(spark: SparkSession, paths: Mapping[str, str], fmt: str = "csv",
                **options: str) -> CrashTables:
    """Opens a set of named tables from a name-to-location map, lazily."""
    return CrashTables(spark, paths, fmt=fmt, options=options)


def table_row_counts(tables: Mapping[str, DataFrame], names: Iterable[str] | None = None
                     ) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, every repeated row counted.

    The counts are one union of global aggregates, so the whole table is a
    single Spark job with one scan per table.
    """
    names = list(names) if names is not None else list(tables)
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


TABLE_LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("units", "persons", "charges", "damages", "endorsements", "restrictions"))
