"""Trip analytics over the zone table: enrichment, borough filters, origin-destination totals,
rankings, daily counts and approximate summaries.

Trips are aggregated per zone id (or zone pair) before any join with zones, so the
shuffles carry a few rows per zone rather than one per trip; a zone that holds a large
share of the pickups is absorbed by the map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.operators.zones import borough_zone_ids, canonical_zones
from meterline.sources.tables import trip_records, trips_view, zone_lookup, zones_view

SEMI_JOIN_BOROUGH = "Northgate"
REPORT_START = dt.datetime(2023, 1, 1)
REPORT_END = dt.datetime(2023, 4, 1)


def trip_zone_enrich(trips: DataFrame, zone_rows: DataFrame) -> DataFrame:
    """Left join of trips to every zone row with their pickup zone id; unmatched trips are kept."""
    z = zone_rows.select(F.col("LocationID").alias("_zid"), F.col("OBJECTID").alias("zone_object_id"),
                         "zone", "borough")
    j = trips.join(z, trips["pickup_zone_id"] == z["_zid"], "left")
    return j.select("vendor_id", "pickup_datetime", "pickup_zone_id", "dropoff_zone_id", "trip_distance",
                    "passenger_count", "total_amount", "partition_date", "zone_object_id", "zone", "borough")


def borough_semi_join(trips: DataFrame, zones: DataFrame, borough: str) -> DataFrame:
    """Trips whose pickup zone id has a zone row in ``borough``; each trip at most once."""
    ids = borough_zone_ids(zones, borough)
    kept = trips.join(ids, trips["pickup_zone_id"] == ids["zone_id"], "left_semi")
    return kept.select("vendor_id", "pickup_datetime", "pickup_zone_id", "trip_distance", "total_amount",
                       "partition_date")


def pickups_per_zone(trips: DataFrame) -> DataFrame:
    """``pickup_zone_id, num_trips`` over all trips, null ids as one group."""
    return trips.groupBy("pickup_zone_id").agg(F.count(F.lit(1)).alias("num_trips"))


def unknown_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup zone ids (null included) that match no zone row, with their trip counts."""
    known = zones.select("zone_id").distinct()
    counts = pickups_per_zone(trips)
    return counts.join(known, counts["pickup_zone_id"] == known["zone_id"], "left_anti")


def zone_key_conflicts(zone_rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Zone ids held by several zone rows, with the distinct boroughs and shapes and the pickups affected."""
    dup = (zone_rows.groupBy(F.col("LocationID").alias("zone_id"))
           .agg(F.count(F.lit(1)).alias("zone_rows"),
                F.countDistinct("borough").alias("boroughs"),
                F.countDistinct("the_geom").alias("geometries"))
           .where(F.col("zone_rows") > 1))
    counts = pickups_per_zone(trips.where(F.col("pickup_zone_id").isNotNull()))
    j = dup.join(counts, dup["zone_id"] == counts["pickup_zone_id"], "left")
    return j.select(dup["zone_id"], "zone_rows", "boroughs", "geometries",
                    F.coalesce(F.col("num_trips"), F.lit(0)).cast("long").alias("pickups"))


def od_borough_matrix(trips: DataFrame, zone_rows: DataFrame) -> DataFrame:
    """Trips and money between pickup and dropoff boroughs (canonical zone row per id)."""
    pairs = (trips.groupBy("pickup_zone_id", "dropoff_zone_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")))
    canon = canonical_zones(zone_rows).select("zone_id", "borough")
    pu = canon.select(F.col("zone_id").alias("_pu"), F.col("borough").alias("pickup_borough"))
    do = canon.select(F.col("zone_id").alias("_do"), F.col("borough").alias("dropoff_borough"))
    j = (pairs.join(pu, pairs["pickup_zone_id"] == pu["_pu"], "left")
         .join(do, pairs["dropoff_zone_id"] == do["_do"], "left"))
    return (j.groupBy("pickup_borough", "dropoff_borough")
            .agg(F.sum("n").cast("long").alias("num_trips"),
                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount")))


def top_zones_by_borough(trips: DataFrame, zone_rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` zones with most pickups in each borough; ties go to the smaller zone id."""
    counts = pickups_per_zone(trips.where(F.col("pickup_zone_id").isNotNull()))
    canon = canonical_zones(zone_rows).where(F.col("borough").isNotNull())
    j = counts.join(canon, counts["pickup_zone_id"] == canon["zone_id"], "inner")
    w = Window.partitionBy("borough").orderBy(F.col("num_trips").desc(), F.col("zone_id").asc())
    return (j.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("borough", F.col("rank").cast("int").alias("rank"), "zone_id", "zone", "num_trips"))


def zone_daily_counts(trips: DataFrame, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Pickups and money per pickup date and zone id over [start, end)."""
    p = F.col("pickup_datetime")
    return (trips.where((p >= F.lit(start)) & (p < F.lit(end)))
            .groupBy(F.to_date(p).alias("pickup_date"), "pickup_zone_id")
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_amount")))


def distance_quantiles(trips: DataFrame, zone_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile distance per pickup borough (exact trip counts).

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregation is partial
    on the map side; rank error is at most 1/accuracy of the group size.
    """
    canon = canonical_zones(zone_rows).select("zone_id", F.col("borough").alias("pickup_borough"))
    t = trips.where(F.col("trip_distance").isNotNull())
    j = t.join(canon, t["pickup_zone_id"] == canon["zone_id"], "left")
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    return (j.groupBy("pickup_borough")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("pickup_borough", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def distinct_routes(raw_trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ estimate of distinct (pickup, dropoff) zone pairs per monthly file."""
    both = F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    pair = F.when(both, F.struct("PULocationID", "DOLocationID"))
    return (raw_trips.groupBy("file_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(pair, rsd).alias("routes")))


def heavy_hitter_zones(raw_trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup zone ids holding at least ``min_share`` of trips with a known zone.

    Zone ids are few, so per-id counts with map-side combining are already small; the
    counts are exact, which meets any approximation bound on them. The total is summed
    over those per-id rows, not over the trips.
    """
    t = raw_trips.where(F.col("PULocationID").isNotNull())
    counts = t.groupBy(F.col("PULocationID").alias("pickup_zone_id")).agg(F.count(F.lit(1)).alias("num_trips"))
    j = counts.withColumn("n", F.sum("num_trips").over(Window.partitionBy()))
    return (j.withColumn("share", F.col("num_trips") / F.col("n"))
            .where(F.col("share") >= F.lit(min_share))
            .select("pickup_zone_id", "num_trips", "share"))


def _inputs(spark, data_dir):
    raw = trip_records(spark, data_dir)
    zl = zone_lookup(spark, data_dir)
    return raw, trips_view(raw), zl


def run_trip_zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    _, trips, zl = _inputs(spark, data_dir)
    return trip_zone_enrich(trips, zl)


def run_borough_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    _, trips, zl = _inputs(spark, data_dir)
    return borough_semi_join(trips, zones_view(zl), SEMI_JOIN_BOROUGH)


def run_unknown_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    _, trips, zl = _inputs(spark, data_dir)
    return unknown_zone_trips(trips, zones_view(zl))


def run_zone_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, trips, zl = _inputs(spark, data_dir)
    return zone_key_conflicts(zl, trips)


def run_od_borough_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    _, trips, zl = _inputs(spark, data_dir)
    return od_borough_matrix(trips, zl)


def run_top_zones_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    _, trips, zl = _inputs(spark, data_dir)
    return top_zones_by_borough(trips, zl)


def run_zone_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, trips, _ = _inputs(spark, data_dir)
    return zone_daily_counts(trips)


def run_approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    _, trips, zl = _inputs(spark, data_dir)
    return distance_quantiles(trips, zl)


def run_approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_routes(trip_records(spark, data_dir))


def run_approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_zones(trip_records(spark, data_dir))


# Reference SQL (DuckDB, over views named after the tables).
TRIP_ZONE_ENRICH_SQL = """
select t.VendorID as vendor_id, t.tpep_pickup_datetime as pickup_datetime, t.PULocationID as pickup_zone_id,
       t.DOLocationID as dropoff_zone_id, t.trip_distance, t.passenger_count, t.total_amount,
       t.file_month as partition_date, z.OBJECTID as zone_object_id, z.zone, z.borough
from trip_records t left join zone_lookup z on t.PULocationID = z.LocationID
"""

BOROUGH_SEMI_JOIN_SQL = """
select VendorID as vendor_id, tpep_pickup_datetime as pickup_datetime, PULocationID as pickup_zone_id,
       trip_distance, total_amount, file_month as partition_date
from trip_records
where PULocationID in (select LocationID from zone_lookup where borough = 'Northgate')
"""

UNKNOWN_ZONE_TRIPS_SQL = """
select PULocationID as pickup_zone_id, count(*)::bigint as num_trips
from trip_records t
where not exists (select 1 from zone_lookup z where z.LocationID = t.PULocationID)
group by 1
"""

ZONE_KEY_CONFLICTS_SQL = """
with d as (select LocationID as zone_id, count(*) as zone_rows, count(distinct borough) as boroughs,
                  count(distinct the_geom) as geometries
           from zone_lookup group by 1 having count(*) > 1)
select d.zone_id, d.zone_rows::bigint, d.boroughs::bigint, d.geometries::bigint,
       (select count(*) from trip_records t where t.PULocationID = d.zone_id)::bigint as pickups
from d
"""

_CANONICAL_ZONE_SQL = """
select LocationID as zone_id, arg_min(borough, OBJECTID) as borough, arg_min(zone, OBJECTID) as zone
from zone_lookup group by 1
"""

OD_BOROUGH_MATRIX_SQL = f"""
with c as ({_CANONICAL_ZONE_SQL})
select pu.borough as pickup_borough, dz.borough as dropoff_borough, count(*)::bigint as num_trips,
       coalesce(sum(t.total_amount), 0.0) as total_amount
from trip_records t
left join c pu on t.PULocationID = pu.zone_id
left join c dz on t.DOLocationID = dz.zone_id
group by 1, 2
"""

TOP_ZONES_BY_BOROUGH_SQL = f"""
with c as ({_CANONICAL_ZONE_SQL}),
n as (select PULocationID as zone_id, count(*) as num_trips from trip_records
      where PULocationID is not null group by 1),
r as (select c.borough, n.zone_id, c.zone, n.num_trips,
             row_number() over (partition by c.borough order by n.num_trips desc, n.zone_id) as rank
      from n join c on n.zone_id = c.zone_id where c.borough is not null)
select borough, rank::int as rank, zone_id, zone, num_trips::bigint from r where rank <= 5
"""

ZONE_DAILY_COUNTS_SQL = """
select tpep_pickup_datetime::date as pickup_date, PULocationID as pickup_zone_id, count(*)::bigint as num_trips,
       coalesce(sum(total_amount), 0.0) as total_amount
from trip_records
where tpep_pickup_datetime >= timestamp '2023-01-01' and tpep_pickup_datetime < timestamp '2023-04-01'
group by 1, 2
"""

HEAVY_HITTER_ZONES_SQL = """
with n as (select count(*) as n from trip_records where PULocationID is not null)
select PULocationID as pickup_zone_id, count(*)::bigint as num_trips, count(*) / any_value(n.n) as share
from trip_records, n where PULocationID is not null group by 1 having count(*) >= 0.01 * any_value(n.n)
"""
