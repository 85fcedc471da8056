"""Request folders read by Spark: one poll lists the folder's request files and their bodies.

Spark's ``binaryFile`` source lists the regular files of a folder (not recursively) with
their modification times; directories are never listed, so a directory named
``archive.json`` is skipped. The glob ``*.json`` is matched case-sensitively. Spark hides
files whose names start with ``.`` or ``_``, and reading a file's content happens only when
the body column is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, mtime`` (epoch seconds with fraction) of the folder's ``*.json`` files."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
             .option("recursiveFileLookup", "false").load(folder))
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        (F.unix_micros(F.col("modificationTime")) / F.lit(1e6)).alias("mtime"))


def poll_folder(spark: SparkSession, folder: str, inbox: str, poll_no: int,
                polled_at: dt.datetime | None = None) -> DataFrame:
    """One poll of a folder, shaped like the listings table the request jobs read."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
             .option("recursiveFileLookup", "false").load(folder))
    at = polled_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return files.select(
        F.lit(inbox).alias("inbox"), F.lit(poll_no).cast("long").alias("poll_no"),
        F.lit(at).cast("timestamp_ntz").alias("polled_at"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.lit(True).alias("is_file"),
        (F.unix_micros(F.col("modificationTime")) / F.lit(1e6)).alias("mtime"),
        F.decode(F.col("content"), "UTF-8").alias("body"))


def record_poll(spark: SparkSession, folder: str, inbox: str, poll_no: int, listings_path: str,
                polled_at: dt.datetime | None = None) -> None:
    """Take one poll now and append it to the listings table at ``listings_path``.

    A poll must capture the folder as it is at poll time, so it is written at once rather
    than kept as a lazy DataFrame that would list the folder again later.
    """
    poll_folder(spark, folder, inbox, poll_no, polled_at).write.mode("append").parquet(listings_path)
