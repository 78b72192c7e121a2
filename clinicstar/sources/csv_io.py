"""CSV exports of the reporting views and typed re-reads of those exports.

The exports are UTF-8, comma separated, with one header line.  Quotes inside
values are doubled, as most spreadsheet and BI tools expect; surrounding
spaces are kept (``' Completed'`` and ``'Obstetrics '`` are real values); a
NULL is an empty field and an empty string is a quoted empty field, so the
two read back apart.  Re-reads apply the declared schema by position and fail
on any malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
}


EMPTY_MARKER = "\u0000"


def export_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as CSV files with a header into the new folder ``path``, packed if ``compression`` names a codec."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, compression=compression).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export by column position with the declared types; malformed lines fail the read."""
    options = dict(CSV_OPTIONS, mode="FAILFAST", enforceSchema="true", multiLine="true")
    # A quoted empty field is read as a marker first, so that it cannot be
    # taken for the empty field that stands for NULL, then turned back into "".
    options["emptyValue"] = EMPTY_MARKER
    raw = spark.read.schema(schema).options(**options).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])


def read_kpi_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.KPI)


def read_detail_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.DETAIL)
