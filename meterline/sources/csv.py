"""CSV files as the city publishes them: header row, quoted fields, doubled inner quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Quote fields holding commas, quotes or line breaks and double inner quotes; write nulls as
# empty unquoted fields and empty strings as "". Keep white space as it is.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    out = df.coalesce(1) if single_file else df
    out.write.options(**CSV_OPTIONS).mode(mode).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read with declared types; fields may span lines.

    The parser reports an unquoted empty field as the null marker and a quoted ``""`` as
    the empty value; a marker that cannot occur in text keeps the two apart.
    """
    opts = dict(CSV_OPTIONS, nullValue=_NULL_MARKER, emptyValue="", multiLine="true")
    return spark.read.options(**opts).schema(schema).csv(path)


def read_csv_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like ``read_csv``; a missing path reads as no rows."""
    try:
        df = read_csv(spark, path, schema)
        df.schema  # resolves the path
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
