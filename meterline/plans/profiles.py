"""Hour-by-weekday trip profiles, their stacked-bar series, and fare per mile by hour.

The profile answers "when do trips start in this borough over these dates": trips are
kept when their pickup zone id belongs to the borough, then counted once per zone row
sharing that id (the zone table has no unique key, and the join keeps that fan-out).
The trips are aggregated per zone id before the join, so the shuffle carries one row per
(zone, hour, weekday) rather than one per trip, and a hot zone costs nothing extra.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.timeparts import day_name, day_of_week_num, hour_of_day
from meterline.operators.zones import borough_zone_ids, zone_fanout
from meterline.sources.tables import trip_records, trips_view, zone_lookup, zones_view

PROFILE_BOROUGH = "Riverside"
PROFILE_START = "2023-01-10"
PROFILE_END = "2023-01-25"
REPORT_START = "2023-01-01"
REPORT_END = "2023-04-01"


def _ts(date_text: str):
    return dt.datetime.fromisoformat(date_text)


def hourly_weekday_profile(trips: DataFrame, zones: DataFrame, borough: str,
                           start: str, end: str) -> DataFrame:
    """Trips by pickup hour and Sunday-0 weekday for one borough over [start, end) midnights."""
    pickup = F.col("pickup_datetime")
    in_range = trips.where((pickup >= F.lit(_ts(start))) & (pickup < F.lit(_ts(end))))
    members = borough_zone_ids(zones, borough)
    per_zone = (in_range.join(members, in_range["pickup_zone_id"] == members["zone_id"], "left_semi")
                .groupBy("pickup_zone_id",
                         hour_of_day(pickup).alias("hour_of_day"),
                         day_of_week_num(pickup).alias("day_of_week_num"))
                .agg(F.count(F.lit(1)).alias("n")))
    fan = zone_fanout(zones)
    joined = per_zone.join(fan, per_zone["pickup_zone_id"] == fan["zone_id"], "inner")
    return (joined.groupBy("hour_of_day", "day_of_week_num")
            .agg(F.sum(F.col("n") * F.col("zone_rows")).cast("long").alias("num_trips"))
            .select("hour_of_day", "day_of_week_num", day_name(F.col("day_of_week_num")).alias("day_of_week"),
                    "num_trips")
            .orderBy("hour_of_day", "day_of_week_num"))


def stacked_series(profile: DataFrame, group_keys: list[str] | None = None) -> DataFrame:
    """Base and top of each weekday's bar segment within each hour of a profile."""
    keys = (group_keys or []) + ["hour_of_day"]
    w = Window.partitionBy(*keys).orderBy("day_of_week_num").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("num_trips").over(w), F.lit(0)).cast("long")
    return (profile.withColumn("segment_base", base)
            .withColumn("segment_top", (F.col("segment_base") + F.col("num_trips")).cast("long")))


def citywide_profile(trips: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Trips by pickup hour and weekday over the whole city, no zone join."""
    pickup = F.col("pickup_datetime")
    return (trips.where((pickup >= F.lit(_ts(start))) & (pickup < F.lit(_ts(end))))
            .groupBy(hour_of_day(pickup).alias("hour_of_day"), day_of_week_num(pickup).alias("day_of_week_num"))
            .agg(F.count(F.lit(1)).alias("num_trips"))
            .select("hour_of_day", "day_of_week_num", day_name(F.col("day_of_week_num")).alias("day_of_week"),
                    "num_trips"))


def fare_per_mile_by_hour(raw_trips: DataFrame) -> DataFrame:
    """Sum of fares over sum of miles per pickup hour, over trips with positive distance and fare."""
    kept = raw_trips.where(F.col("tpep_pickup_datetime").isNotNull()
                           & (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    return (kept.groupBy(hour_of_day(F.col("tpep_pickup_datetime")).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile")))


def run_hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = trips_view(trip_records(spark, data_dir))
    zones = zones_view(zone_lookup(spark, data_dir))
    return hourly_weekday_profile(trips, zones, PROFILE_BOROUGH, PROFILE_START, PROFILE_END)


def run_stacked_profile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return stacked_series(run_hourly_weekday_profile(spark, data_dir)).orderBy("hour_of_day", "day_of_week_num")


def run_hour_weekday_citywide(spark: SparkSession, data_dir: str) -> DataFrame:
    return citywide_profile(trips_view(trip_records(spark, data_dir)))


def run_fare_per_mile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_per_mile_by_hour(trip_records(spark, data_dir))


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.
HOURLY_WEEKDAY_PROFILE_SQL = """
select hour(t.tpep_pickup_datetime)::bigint as hour_of_day,
       dayofweek(t.tpep_pickup_datetime)::bigint as day_of_week_num,
       dayname(t.tpep_pickup_datetime) as day_of_week,
       count(*)::bigint as num_trips
from trip_records t
join zone_lookup z on t.PULocationID = z.LocationID
where t.tpep_pickup_datetime >= timestamp '2023-01-10'
  and t.tpep_pickup_datetime < timestamp '2023-01-25'
  and t.PULocationID in (select LocationID from zone_lookup where borough = 'Riverside')
group by 1, 2, 3
order by 1, 2
"""

STACKED_PROFILE_SERIES_SQL = f"""
with p as ({HOURLY_WEEKDAY_PROFILE_SQL})
select hour_of_day, day_of_week_num, day_of_week, num_trips,
       coalesce(sum(num_trips) over (partition by hour_of_day order by day_of_week_num
                rows between unbounded preceding and 1 preceding), 0)::bigint as segment_base,
       (coalesce(sum(num_trips) over (partition by hour_of_day order by day_of_week_num
                rows between unbounded preceding and 1 preceding), 0) + num_trips)::bigint as segment_top
from p
"""

HOUR_WEEKDAY_CITYWIDE_SQL = """
select hour(tpep_pickup_datetime)::bigint as hour_of_day,
       dayofweek(tpep_pickup_datetime)::bigint as day_of_week_num,
       dayname(tpep_pickup_datetime) as day_of_week,
       count(*)::bigint as num_trips
from trip_records
where tpep_pickup_datetime >= timestamp '2023-01-01' and tpep_pickup_datetime < timestamp '2023-04-01'
group by 1, 2, 3
"""

FARE_PER_MILE_BY_HOUR_SQL = """
select hour(tpep_pickup_datetime)::bigint as hour_of_day, count(*)::bigint as trips,
       sum(fare_amount) / sum(trip_distance) as fare_per_mile
from trip_records
where tpep_pickup_datetime is not null and trip_distance > 0 and fare_amount > 0
group by 1
"""
