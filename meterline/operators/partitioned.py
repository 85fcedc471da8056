"""A typed Parquet table partitioned by one string column, whose partitions are replaced whole.

Replacing a partition is Spark's own ``INSERT OVERWRITE``: dynamic partition overwrite
for the partitions present in the new rows, and a static overwrite with no rows for a
requested partition whose new input is empty, so an empty reload clears its month.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.session import path_exists

_SAFE_VALUE = re.compile(r"^[0-9A-Za-z_\-]+$")


class PartitionedTable:
    """Catalog table over ``location``; created if absent, existing partitions recovered."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, partition_col: str,
                 name: str | None = None):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.partition_col = partition_col
        self.name = name or "meterline_" + hashlib.sha1(location.encode()).hexdigest()[:16]
        self.columns = [f.name for f in schema.fields]
        self.create_if_absent()

    def create_if_absent(self) -> None:
        data_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({data_cols}) USING parquet "
                       f"PARTITIONED BY (`{self.partition_col}`) LOCATION '{location}'")
        if path_exists(self.spark, self.location):
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast rows to the table's types and order (inserts are by position)."""
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def replace_partitions(self, rows: DataFrame, clear: list[str] | None = None) -> None:
        """Replace every partition present in ``rows``; empty the partitions listed in ``clear``.

        ``clear`` names partitions whose new input holds no rows (an empty reload), which a
        dynamic overwrite alone would leave untouched.
        """
        data = self.conform(rows)
        # insertInto takes the overwrite mode from the session, not from writer options.
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key, "static")
        self.spark.conf.set(key, "dynamic")
        try:
            data.write.insertInto(self.name, overwrite=True)
        finally:
            self.spark.conf.set(key, before)
        for value in sorted(set(clear or [])):
            self.clear_partition(value)

    def clear_partition(self, value: str) -> None:
        if not _SAFE_VALUE.match(value):
            raise ValueError(f"unsafe partition value {value!r}")
        data_cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                              for f in self.schema.fields if f.name != self.partition_col)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (`{self.partition_col}` = '{value}') "
                       f"SELECT {data_cols} WHERE false")

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.columns)
