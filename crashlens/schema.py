"""Fixed column types of the crash-record tables.

Columns are always bound by name: a scan first reads text (or whatever the
storage holds), then casts each known column to its listed type. Columns that
are not listed pass through unchanged, so wider exports keep working.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
TIMESTAMP = T.TimestampNTZType()


def _cols(pairs: str) -> dict[str, T.DataType]:
    kinds = {"string": STRING, "bigint": LONG, "int": INT, "double": DOUBLE,
             "timestamp": TIMESTAMP}
    out: dict[str, T.DataType] = {}
    for item in pairs.split(","):
        name, kind = item.split()
        out[name] = kinds[kind]
    return out


# Known columns and their types, per table, in export order.
TABLE_TYPES: dict[str, dict[str, T.DataType]] = {
    "crashes": _cols(
        "CRASH_ID bigint, RPT_SEQ_NBR int, CRASH_DATE timestamp, RPT_RECEIVED_TS timestamp,"
        "RPT_CNTY_ID string, RPT_CITY_ID string, CRASH_SEV_ID string, CRASH_SPEED_LIMIT int,"
        "WTHR_COND_ID string, LIGHT_COND_ID string, LATITUDE double, LONGITUDE double,"
        "INVESTIGATOR_NARRATIVE string"),
    "units": _cols(
        "CRASH_ID bigint, UNIT_NBR int, UNIT_DESC_ID string, VEH_LIC_STATE_ID string, VIN string,"
        "VEH_MOD_YEAR int, VEH_COLOR_ID string, VEH_MAKE_ID string, VEH_BODY_STYL_ID string,"
        "FIN_RESP_TYPE_ID string, VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string,"
        "CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, TOT_INJRY_CNT int, DEATH_CNT int"),
    "persons": _cols(
        "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string,"
        "PRSN_INJRY_SEV_ID string, PRSN_AGE int, PRSN_ETHNICITY_ID string, PRSN_GNDR_ID string,"
        "PRSN_HELMET_ID string, PRSN_ALC_RSLT_ID string, PRSN_BAC_TEST_RSLT double, DEATH_CNT int,"
        "DRVR_LIC_STATE_ID string, DRVR_LIC_CLS_ID string, DRVR_ZIP string"),
    "charges": _cols(
        "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, CHARGE string, CITATION_NBR string"),
    "damages": _cols("CRASH_ID bigint, DAMAGED_PROPERTY string"),
    "endorsements": _cols("CRASH_ID bigint, UNIT_NBR int, DRVR_LIC_ENDORS_ID string"),
    "restrictions": _cols("CRASH_ID bigint, UNIT_NBR int, DRVR_LIC_RESTRIC_ID string"),
    "codebook": _cols("FIELD_NAME string, CODE_ID string, CODE_DESC string"),
}

# The six tables a report batch opens, and the seven crash-record tables.
REPORT_TABLES = ("units", "persons", "charges", "damages", "endorsements", "restrictions")
RECORD_TABLES = ("crashes",) + REPORT_TABLES

UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
VERSION_KEY = ("CRASH_ID", "RPT_SEQ_NBR")


def struct_of(table: str) -> T.StructType:
    """The known columns of ``table`` as a ``StructType``, all nullable."""
    return T.StructType([T.StructField(n, t, True) for n, t in TABLE_TYPES[table].items()])
