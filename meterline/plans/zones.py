"""Zone statistics with geometry, their GeoJSON export and read-back, the map layer table,
zone shape parsing, the zone CSV round trip, and the monthly refresh job.

Zone statistics count every trip once per zone row sharing its pickup zone id, then keep
rows of one borough with a geometry. Trips are counted per zone id first; only those
per-id counts meet the zone rows, so grouping on the long WKT text touches a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.wkt import geojson_geometry, geometry_type, ring_count, wkt_coordinates, wkt_tag
from meterline.operators.calendar import month_keys
from meterline.operators.partitioned import PartitionedTable
from meterline.plans.trips import (ZONE_MONTH_COUNTS_SCHEMA, load_trip_month, month_file_rows, refresh_zone_month_counts,
                                   refresh_zones, trips_table)
from meterline.session import workspace
from meterline.sources.csv import read_csv, write_csv
from meterline.sources.geojson import feature_text, read_feature_collections, write_feature_collections
from meterline.sources.tables import ZONE_LOOKUP_SCHEMA, trip_records, trips_view, zone_lookup, zones_view

STATS_BOROUGH = "Northgate"
REFRESH_START = "2023-01-01"
REFRESH_END = "2023-04-01"

FEATURE_PROPERTIES = T.StructType([T.StructField("zone", T.StringType()),
                                   T.StructField("borough", T.StringType()),
                                   T.StructField("num_trips", T.LongType())])


def zone_trip_stats(trips: DataFrame, zones: DataFrame, borough: str | None = None) -> DataFrame:
    """Pickups per (zone, borough, geometry) of one borough, or of every non-null borough."""
    counts = (trips.where(F.col("pickup_zone_id").isNotNull())
              .groupBy("pickup_zone_id").agg(F.count(F.lit(1)).alias("n")))
    return stats_from_zone_counts(counts, zones, borough)


def stats_from_zone_counts(counts: DataFrame, zones: DataFrame, borough: str | None = None) -> DataFrame:
    """Zone statistics from per-zone-id pickup counts ``pickup_zone_id, n``."""
    z = zones.where(F.col("geometry").isNotNull() & F.col("borough").isNotNull())
    if borough is not None:
        z = z.where(F.col("borough") == F.lit(borough))
    j = counts.join(z, counts["pickup_zone_id"] == z["zone_id"], "inner")
    return (j.groupBy("zone", "borough", "geometry")
            .agg(F.sum("n").cast("long").alias("num_trips")))


def zone_trip_stats_by_month(trips: DataFrame, zones: DataFrame, borough: str) -> DataFrame:
    """Zone statistics of one borough per monthly file: the per-month layers of the map.

    Summed over the months they give :func:`zone_trip_stats`. Trips are counted per
    (month, zone id) first, so the join sees months x zone ids rows.
    """
    counts = (trips.where(F.col("pickup_zone_id").isNotNull())
              .groupBy(F.col("partition_date").alias("file_month"), "pickup_zone_id")
              .agg(F.count(F.lit(1)).alias("n")))
    z = zones.where(F.col("geometry").isNotNull() & (F.col("borough") == F.lit(borough)))
    j = counts.join(z, counts["pickup_zone_id"] == z["zone_id"], "inner")
    return (j.groupBy("file_month", "zone", "borough", "geometry")
            .agg(F.sum("n").cast("long").alias("num_trips")))


def zone_features(stats: DataFrame) -> DataFrame:
    """Stats numbered from 0 by (zone, geometry text), with parsed GeoJSON geometry.

    Zone statistics hold at most one row per zone-file row (the trips are already
    aggregated away), so numbering them with one ordered window is a sort of a few
    hundred rows, whatever the trip volume.
    """
    order = Window.orderBy("zone", "geometry")
    numbered = stats.withColumn("feature_id", (F.row_number().over(order) - 1).cast("long"))
    coords = wkt_coordinates(F.col("geometry"))
    gtype = geometry_type(F.col("geometry"), coords)
    return (numbered.withColumn("_coords", coords).withColumn("_gtype", gtype)
            .withColumn("geometry_json", geojson_geometry(F.col("_gtype"), F.col("_coords")))
            .withColumn("geometry_error", F.when(F.col("geometry_json").isNull(),
                                                 F.concat(F.lit("unsupported WKT: "), wkt_tag(F.col("geometry")))))
            .drop("_coords", "_gtype"))


def write_zone_geojson(features: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One FeatureCollection: id, geometry, and properties zone, borough, num_trips."""
    props = F.struct("zone", "borough", "num_trips")
    text = feature_text(F.col("feature_id"), F.col("geometry_json"), props, F.col("geometry_error"))
    write_feature_collections(features.select("feature_id", text.alias("feature")), path, single=True, mode=mode)


def read_zone_geojson(spark: SparkSession, path: str) -> DataFrame:
    return read_feature_collections(spark, path, FEATURE_PROPERTIES)


def map_layer(features: DataFrame) -> DataFrame:
    """Each feature's position on a linear colour scale: (n - min) / (max - min), 0 when all equal.

    Features are bounded by the zone file, so the minimum and maximum are taken over one
    window of all of them.
    """
    everything = Window.partitionBy()
    j = (features.withColumn("lo", F.min("num_trips").over(everything))
         .withColumn("hi", F.max("num_trips").over(everything)))
    pos = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(
        (F.col("num_trips") - F.col("lo")).cast("double") / (F.col("hi") - F.col("lo")).cast("double"))
    return j.select("feature_id", "zone", "geometry", "num_trips", pos.alias("color_position"))


def parse_zone_geometry(zone_rows: DataFrame) -> DataFrame:
    """Every zone row's WKT as typed polygon coordinates, its type, a support flag and ring count."""
    coords = wkt_coordinates(F.col("the_geom"))
    return (zone_rows.select("OBJECTID", F.col("LocationID").alias("zone_id"), "the_geom", coords.alias("coordinates"))
            .select("OBJECTID", "zone_id",
                    geometry_type(F.col("the_geom"), F.col("coordinates")).alias("geometry_type"),
                    "coordinates",
                    F.col("coordinates").isNotNull().alias("supported"),
                    F.when(F.col("coordinates").isNotNull(), ring_count(F.col("coordinates"))).alias("ring_count")))


def zone_csv_roundtrip(spark: SparkSession, zone_rows: DataFrame, path: str) -> DataFrame:
    """Write the zone rows as CSV and read them back with the declared types."""
    write_csv(zone_rows, path)
    return read_csv(spark, path, ZONE_LOOKUP_SCHEMA)


def _inputs(spark, data_dir):
    return trips_view(trip_records(spark, data_dir)), zones_view(zone_lookup(spark, data_dir))


def run_zone_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, zones = _inputs(spark, data_dir)
    root = workspace(spark, "zone-stats")
    # Stored once: the GeoJSON export and the returned rows both read it.
    zone_trip_stats(trips, zones, STATS_BOROUGH).write.parquet(root + "/stats")
    stats = spark.read.parquet(root + "/stats")
    write_zone_geojson(zone_features(stats), root + "/zone_stats.geojson")
    return stats


def run_zone_trip_stats_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, zones = _inputs(spark, data_dir)
    return zone_trip_stats_by_month(trips, zones, STATS_BOROUGH)


def run_zone_stats_all_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, zones = _inputs(spark, data_dir)
    return zone_trip_stats(trips, zones, None)


def run_zone_stats_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, zones = _inputs(spark, data_dir)
    root = workspace(spark, "zone-stats")
    zone_trip_stats(trips, zones, STATS_BOROUGH).write.parquet(root + "/stats")
    features = zone_features(spark.read.parquet(root + "/stats"))
    write_zone_geojson(features, root + "/zone_stats.geojson")
    return features.select("feature_id", "zone", "borough", "num_trips", "geometry_json")


def run_geojson_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, zones = _inputs(spark, data_dir)
    path = workspace(spark, "zone-stats") + "/zone_stats.geojson"
    write_zone_geojson(zone_features(zone_trip_stats(trips, zones, STATS_BOROUGH)), path)
    return read_zone_geojson(spark, path)


def run_zone_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, zones = _inputs(spark, data_dir)
    return map_layer(zone_features(zone_trip_stats(trips, zones, STATS_BOROUGH)))


def run_zone_geometry_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_zone_geometry(zone_lookup(spark, data_dir))


def run_zone_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_csv_roundtrip(spark, zone_lookup(spark, data_dir), workspace(spark, "zone-csv") + "/zones.csv")


def monthly_refresh(spark: SparkSession, raw_trips: DataFrame, zone_rows: DataFrame, month_key: str,
                    root: str, borough: str = STATS_BOROUGH) -> DataFrame:
    """One monthly run: load the month's trips, replace zones, recompute stats, GeoJSON and map layer.

    ``month_key`` is the month's ``YYYY-MM-01`` key; the month label is its ``YYYY-MM`` part.
    Only the loaded month is recounted: its partition of the per-month zone counts is
    replaced from its trips partition, and the statistics are summed from those counts,
    so a run's cost follows one month of trips, not the whole history.
    Returns the zone statistics after the run.
    """
    month = month_key[:7]
    table = trips_table(spark, f"{root}/trips")
    emptied = load_trip_month(table, month_file_rows(raw_trips, month), month)
    counts_table = PartitionedTable(spark, f"{root}/zone_month_counts", ZONE_MONTH_COUNTS_SCHEMA, "file_month")
    month_trips = table.read().where(F.col("partition_date") == F.lit(month))
    refresh_zone_month_counts(counts_table, month_trips, emptied=[month] if emptied else None)
    refresh_zones(zone_rows, f"{root}/zones")
    zones = spark.read.parquet(f"{root}/zones")
    per_zone = (counts_table.read().where(F.col("pickup_zone_id").isNotNull())
                .groupBy("pickup_zone_id").agg(F.sum("num_trips").alias("n")))
    stats = stats_from_zone_counts(per_zone, zones, borough)
    features = zone_features(stats)
    write_zone_geojson(features, f"{root}/zone_stats/month_key={month_key}", mode="overwrite")
    map_layer(features).write.mode("overwrite").parquet(f"{root}/map_layer")
    return stats


def run_monthly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace(spark, "monthly-refresh")
    raw, zone_rows = trip_records(spark, data_dir), zone_lookup(spark, data_dir)
    stats = None
    for key in month_keys(REFRESH_START, REFRESH_END):
        stats = monthly_refresh(spark, raw, zone_rows, key, root)
    return stats


# Reference SQL (DuckDB, over views named after the tables).
ZONE_TRIP_STATS_SQL = """
select z.zone, z.borough, z.the_geom as geometry, count(*)::bigint as num_trips
from trip_records t join zone_lookup z on t.PULocationID = z.LocationID
where z.borough = 'Northgate' and z.the_geom is not null
group by 1, 2, 3
"""

ZONE_STATS_ALL_BOROUGHS_SQL = """
select z.zone, z.borough, z.the_geom as geometry, count(*)::bigint as num_trips
from trip_records t join zone_lookup z on t.PULocationID = z.LocationID
where z.borough is not null and z.the_geom is not null
group by 1, 2, 3
"""

MONTHLY_REFRESH_JOB_SQL = ZONE_TRIP_STATS_SQL

ZONE_CSV_ROUNDTRIP_SQL = "select * from zone_lookup"

ZONE_TABLE_SQL = ZONE_TRIP_STATS_SQL

ZONE_MAP_LAYER_SQL = f"""
with s as ({ZONE_TRIP_STATS_SQL}),
f as (select row_number() over (order by zone, geometry) - 1 as feature_id, * from s),
b as (select min(num_trips) as lo, max(num_trips) as hi from f)
select feature_id::bigint as feature_id, zone, geometry, num_trips,
       case when hi = lo then 0.0 else (num_trips - lo)::double / (hi - lo) end as color_position
from f, b
"""

ZONE_TRIP_STATS_BY_MONTH_SQL = """
select t.file_month, z.zone, z.borough, z.the_geom as geometry, count(*)::bigint as num_trips
from trip_records t join zone_lookup z on t.PULocationID = z.LocationID
where z.borough = 'Northgate' and z.the_geom is not null
group by 1, 2, 3, 4
"""
