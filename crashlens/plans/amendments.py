"""What later versions of a crash report changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns that identify a version rather than describe the crash.
VERSION_COLUMNS = ("CRASH_ID", "RPT_SEQ_NBR", "RPT_RECEIVED_TS")


def as_text(value: Column, kind: T.DataType) -> Column:
    """A value as text: microseconds for times, six decimals for fractions, the rest unaltered."""
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        text = value.cast("string")
        return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(value.isNotNull(), F.format_string("%.6f", value))
    return value.cast("string")


def crash_amendment_log(crashes: DataFrame) -> DataFrame:
    """One row per field that a version changed against the version before it.

    The version before is the next lower one present, whatever arrived first;
    repeated rows count once. Values are compared exactly, before they are
    turned into text, and NULL equals NULL. Only crashes with several versions are sorted.
    """
    fields = [f for f in crashes.schema.fields if f.name not in VERSION_COLUMNS]
    amended = (crashes.groupBy("CRASH_ID")
               .agg(F.min("RPT_SEQ_NBR").alias("low"), F.max("RPT_SEQ_NBR").alias("high"))
               .where("low < high").select("CRASH_ID"))
    versions = crashes.join(amended, "CRASH_ID", "left_semi").select(
        "CRASH_ID", "RPT_SEQ_NBR", F.struct(*[f.name for f in fields]).alias("new"))
    before = Window.partitionBy("CRASH_ID").orderBy("RPT_SEQ_NBR")
    # A repeated row follows its own copy, so it is no change either.
    changes = versions.withColumn("old", F.lag("new").over(before)).where(
        F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")))
    each = F.array(*[F.when(~F.col(f"old.{f.name}").eqNullSafe(F.col(f"new.{f.name}")), F.struct(
        F.lit(f.name).alias("field_name"),
        as_text(F.col(f"old.{f.name}"), f.dataType).alias("old_value"),
        as_text(F.col(f"new.{f.name}"), f.dataType).alias("new_value"))) for f in fields])
    return changes.select("CRASH_ID", "RPT_SEQ_NBR", F.explode(F.array_compact(each)).alias("c")
                          ).select("CRASH_ID", "RPT_SEQ_NBR", "c.*")


_COMPARED = {
    "CRASH_DATE": "strftime({}, '%Y-%m-%d %H:%M:%S.%f')", "RPT_CNTY_ID": "{}", "RPT_CITY_ID": "{}",
    "CRASH_SEV_ID": "{}", "CRASH_SPEED_LIMIT": "CAST({} AS VARCHAR)", "WTHR_COND_ID": "{}",
    "LIGHT_COND_ID": "{}", "LATITUDE": "printf('%.6f', {})", "LONGITUDE": "printf('%.6f', {})",
    "INVESTIGATOR_NARRATIVE": "{}"}

CRASH_AMENDMENT_LOG_SQL = """
WITH v AS (SELECT DISTINCT * FROM crashes),
     p AS (SELECT a.CRASH_ID, a.RPT_SEQ_NBR, a AS n, b AS o
           FROM v a JOIN v b ON a.CRASH_ID = b.CRASH_ID AND b.RPT_SEQ_NBR = (
             SELECT max(c.RPT_SEQ_NBR) FROM v c
             WHERE c.CRASH_ID = a.CRASH_ID AND c.RPT_SEQ_NBR < a.RPT_SEQ_NBR))
""" + " UNION ALL ".join(
    f"SELECT CRASH_ID, RPT_SEQ_NBR, '{name}' AS field_name, {text.format('o.' + name)} AS old_value, "
    f"{text.format('n.' + name)} AS new_value FROM p WHERE o.{name} IS DISTINCT FROM n.{name}\n"
    for name, text in _COMPARED.items())
