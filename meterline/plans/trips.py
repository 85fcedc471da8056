"""Loading monthly trip files into the typed, month-partitioned trips table.

Loading month M replaces the table's ``partition_date = M`` partition with that file's
rows, cast to the table types, so reloads never duplicate and other months stay as they
are. Rows keep the month of the file they came in; they are never moved by pickup time.
Many months are replaced in one job by dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators.partitioned import PartitionedTable
from meterline.session import workspace
from meterline.sources.tables import (TRIP_FILE_SCHEMA, TRIPS_PARTITION_COLUMN, TRIPS_SCHEMA, trip_records,
                                      trips_view, zone_lookup, zones_view)


def trips_table(spark: SparkSession, location: str) -> PartitionedTable:
    """The trips table at ``location``, created with its declared types if absent."""
    return PartitionedTable(spark, location, TRIPS_SCHEMA, TRIPS_PARTITION_COLUMN)


def month_file_rows(raw: DataFrame, month: str) -> DataFrame:
    """The rows that arrived in month ``month``'s file."""
    return raw.where(F.col("file_month") == F.lit(month)).drop("file_month")


def file_to_trips(file_rows: DataFrame, month: str) -> DataFrame:
    """A month file's rows under the table's names and types, stamped with the month."""
    return trips_view(file_rows.withColumn("file_month", F.lit(month)))


def load_trip_months(table: PartitionedTable, files: dict[str, DataFrame]) -> list[str]:
    """Replace each month of ``files`` with its file's rows; an empty file clears its month.

    Returns the months that were cleared.

    Emptiness is checked per file with ``isEmpty`` (it stops at the first row), so the
    months are not scanned twice.
    """
    if not files:
        return []
    frames = [table.conform(file_to_trips(rows, month)) for month, rows in sorted(files.items())]
    combined = frames[0]
    for f in frames[1:]:
        combined = combined.unionByName(f)
    empty = [month for month, rows in sorted(files.items()) if rows.isEmpty()]
    table.replace_partitions(combined, clear=empty)
    return empty


def load_trip_month(table: PartitionedTable, file_rows: DataFrame, month: str) -> bool:
    """Replace one month; returns whether the file was empty (and the month cleared)."""
    return bool(load_trip_months(table, {month: file_rows}))


def validate_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a replacement file, checking it holds every raw trip column in a castable type."""
    df = spark.read.parquet(path)
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in TRIP_FILE_SCHEMA.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _castable(have[f.name], f.dataType):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}")
    if problems:
        raise ValueError(f"{path}: " + "; ".join(problems))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRIP_FILE_SCHEMA.fields])


def _castable(src: T.DataType, dst: T.DataType) -> bool:
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    if isinstance(dst, numeric):
        return isinstance(src, numeric)
    if isinstance(dst, (T.TimestampNTZType, T.TimestampType)):
        return isinstance(src, (T.TimestampNTZType, T.TimestampType, T.DateType))
    return isinstance(src, type(dst))


def backfill_trip_months(spark: SparkSession, table: PartitionedTable, paths: dict[str, str]) -> None:
    """Reload the given months from replacement files, all validated before any partition changes."""
    files = {month: validate_trip_file(spark, path) for month, path in paths.items()}
    load_trip_months(table, files)


def zone_month_counts(trips: DataFrame) -> DataFrame:
    """Pickups per zone id per loaded monthly file (by file, not pickup time)."""
    return (trips.groupBy(F.col(TRIPS_PARTITION_COLUMN).alias("file_month"), "pickup_zone_id")
            .agg(F.count(F.lit(1)).alias("num_trips")))


ZONE_MONTH_COUNTS_SCHEMA = T.StructType([T.StructField("pickup_zone_id", T.IntegerType()),
                                         T.StructField("num_trips", T.LongType()),
                                         T.StructField("file_month", T.StringType())])


def refresh_zone_month_counts(table: PartitionedTable, trips: DataFrame, emptied: list[str] | None = None) -> None:
    """Replace the counts of the months present in ``trips``; clear the ``emptied`` months."""
    table.replace_partitions(zone_month_counts(trips), clear=emptied)


def refresh_zones(zone_rows: DataFrame, path: str) -> None:
    """Replace the whole zones table from the zone file's rows."""
    zones_view(zone_rows).write.mode("overwrite").parquet(path)


def run_monthly_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    table = trips_table(spark, workspace(spark, "trips") + "/trips")
    # Every month of the input, each from its own file's rows, replaced in one job.
    table.replace_partitions(trips_view(trip_records(spark, data_dir)))
    return table.read()


def run_zone_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    path = workspace(spark, "zones") + "/zones"
    refresh_zones(zone_lookup(spark, data_dir), path)
    return spark.read.parquet(path)


def run_zone_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    table = PartitionedTable(spark, workspace(spark, "zone-month-counts") + "/counts",
                             ZONE_MONTH_COUNTS_SCHEMA, "file_month")
    refresh_zone_month_counts(table, trips_view(trip_records(spark, data_dir)))
    return table.read().select("file_month", "pickup_zone_id", "num_trips")


MONTHLY_TRIP_LOAD_SQL = """
select VendorID as vendor_id, PULocationID as pickup_zone_id, DOLocationID as dropoff_zone_id,
       RatecodeID as rate_code_id, payment_type, tpep_dropoff_datetime as dropoff_datetime,
       tpep_pickup_datetime as pickup_datetime, trip_distance, passenger_count, total_amount,
       file_month as partition_date
from trip_records
"""

ZONE_TABLE_REFRESH_SQL = "select LocationID as zone_id, zone, borough, the_geom as geometry from zone_lookup"

ZONE_MONTH_COUNTS_SQL = """
select file_month, PULocationID as pickup_zone_id, count(*)::bigint as num_trips from trip_records group by 1, 2
"""
