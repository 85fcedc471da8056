"""The input tables, their declared schemas, and the renamed views the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_RECORDS_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("file_month", T.StringType()),
])

# Raw columns of a monthly trip file (the file itself carries no month column).
TRIP_FILE_SCHEMA = T.StructType([f for f in TRIP_RECORDS_SCHEMA.fields if f.name != "file_month"])

ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("OBJECTID", T.LongType()),
    T.StructField("Shape_Leng", T.DoubleType()),
    T.StructField("the_geom", T.StringType()),
    T.StructField("Shape_Area", T.DoubleType()),
    T.StructField("zone", T.StringType()),
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("borough", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# The typed trips table: (table column, type, raw column), in table order.
TRIPS_COLUMNS = [
    ("vendor_id", "int", "VendorID"),
    ("pickup_zone_id", "int", "PULocationID"),
    ("dropoff_zone_id", "int", "DOLocationID"),
    ("rate_code_id", "double", "RatecodeID"),
    ("payment_type", "int", "payment_type"),
    ("dropoff_datetime", "timestamp_ntz", "tpep_dropoff_datetime"),
    ("pickup_datetime", "timestamp_ntz", "tpep_pickup_datetime"),
    ("trip_distance", "double", "trip_distance"),
    ("passenger_count", "double", "passenger_count"),
    ("total_amount", "double", "total_amount"),
]
TRIPS_PARTITION_COLUMN = "partition_date"

_TYPES = {"int": T.IntegerType(), "double": T.DoubleType(), "timestamp_ntz": T.TimestampNTZType()}

TRIPS_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind]) for name, kind, _ in TRIPS_COLUMNS]
    + [T.StructField(TRIPS_PARTITION_COLUMN, T.StringType())])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables kept as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TRIP_RECORDS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/trip_records.parquet")


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ZONE_LOOKUP_SCHEMA).parquet(f"{data_dir.rstrip('/')}/zone_lookup.parquet")


def trips_view(raw: DataFrame, partition_col: str = "file_month", keep: list[str] | None = None) -> DataFrame:
    """Trip rows under the trips table's names and types; the month label comes from the file. Columns to ``keep`` come last."""
    cols = [F.col(src).cast(kind).alias(name) for name, kind, src in TRIPS_COLUMNS]
    return raw.select(*cols, F.col(partition_col).alias(TRIPS_PARTITION_COLUMN), *(keep or []))


def zones_view(zone_rows: DataFrame) -> DataFrame:
    """The zones table: one row per zone file row, duplicates of the id kept."""
    return zone_rows.select(
        F.col("LocationID").cast("int").alias("zone_id"),
        F.col("zone"), F.col("borough"),
        F.col("the_geom").alias("geometry"))
