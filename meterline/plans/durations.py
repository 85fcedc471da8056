"""Trip durations per pair of zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.timeparts import hour_of_day
from meterline.sources.tables import trip_records, trips_view

KEY = ["pickup_zone_id", "dropoff_zone_id", "hour_of_day"]
COARSE = 64_000_000  # microseconds that the first step of the selection takes together


def zone_pair_durations(trips: DataFrame) -> DataFrame:
    """Exact median duration per pickup zone, dropoff zone and hour of pickup.

    Trips without a zone or time, or with the dropoff before the pickup, are left out. The median is selected on counts of
    equal durations, first of about a minute, then of the minutes that hold the middle: tasks add counts up before they are
    shuffled, so a pair that has a large share of all trips is never gathered anywhere.
    """
    length = F.expr("CAST(CAST(dropoff_datetime - pickup_datetime AS INTERVAL SECOND) AS DECIMAL(20, 6))") * 1_000_000
    used = trips.dropna(subset=["pickup_zone_id", "dropoff_zone_id", "pickup_datetime", "dropoff_datetime"]).where("dropoff_datetime >= pickup_datetime")
    counts = used.select("pickup_zone_id", "dropoff_zone_id", hour_of_day(F.col("pickup_datetime")).alias("hour_of_day"), length.cast("long").alias("micros")) \
        .groupBy(*KEY, F.floor(F.col("micros") / COARSE).alias("minute"), "micros").agg(F.count("*").alias("n"))

    def holding_middle(rows: DataFrame, order: str, *parts: str) -> DataFrame:
        """Rows whose counts reach over the lower or the upper of the two middle trips, with the trips ``before`` them."""
        earlier = Window.partitionBy(*KEY, *parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        start = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.col("before")
        return rows.withColumn("before", start).where("before <= num_trips div 2 AND before + n > (num_trips - 1) div 2")

    minutes = counts.groupBy(*KEY, "minute").agg(F.sum("n").alias("n")) \
        .withColumn("num_trips", F.sum("n").over(Window.partitionBy(*KEY))).withColumn("before", F.lit(0))
    middle = holding_middle(minutes, "minute").drop("n")
    return holding_middle(counts.join(middle, [*KEY, "minute"]), "micros", "minute").groupBy(*KEY, "num_trips") \
        .agg(((F.min("micros") + F.max("micros")) / 2_000_000).alias("median_seconds"))


def run_zone_pair_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pair_durations(trips_view(trip_records(spark, data_dir)))


ZONE_PAIR_DURATIONS_SQL = """
select PULocationID as pickup_zone_id, DOLocationID as dropoff_zone_id, hour(tpep_pickup_datetime)::bigint as hour_of_day,
       count(*)::bigint as num_trips, median(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 as median_seconds
from trip_records
where PULocationID is not null and DOLocationID is not null and tpep_dropoff_datetime >= tpep_pickup_datetime
group by 1, 2, 3
"""
