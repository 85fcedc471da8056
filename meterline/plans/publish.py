"""Publishing the trips that reports can use, and setting the others aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators.committed import CommittedTables
from meterline.plans.weekly import REPORT_END, REPORT_START
from meterline.session import workspace
from meterline.sources.tables import TRIPS_PARTITION_COLUMN, TRIPS_SCHEMA, trip_records, trips_view

CLEAN_SCHEMA = T.StructType([*TRIPS_SCHEMA, T.StructField("copies", T.LongType()), T.StructField("reason", T.StringType())])
PUBLISHED = T.StructField("published", T.BooleanType())


def clean_trips(raw: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Each different row of the monthly files once, with its number of ``copies`` and the ``reason`` why it is unusable."""
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    reason = (F.when(pickup.isNull() | dropoff.isNull(), "missing_time")
              .when((pickup < F.lit(start).cast("timestamp_ntz")) | (pickup >= F.lit(end).cast("timestamp_ntz")), "outside_span")
              .when(dropoff < pickup, "negative_duration"))
    distinct = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    return trips_view(distinct, keep=["copies"]).withColumn("reason", reason)


def publish_trips(spark: SparkSession, raw: DataFrame, root: str) -> CommittedTables:
    """Replace the published and the quarantined trips under ``root``, both in one pass and in one commit."""
    store = CommittedTables(spark, root)
    run = store.new_run()
    rows = clean_trips(raw).withColumn("published", F.col("reason").isNull())
    store.write(run, "trips", rows, "published", TRIPS_PARTITION_COLUMN)
    store.commit(run, spark.createDataFrame([(run,)], "name string"))
    return store


def published_trips(store: CommittedTables) -> DataFrame:
    return _newest(store).where("published").drop("published", "reason")


def quarantined_trips(store: CommittedTables) -> DataFrame:
    return _newest(store).where("NOT published").drop("published")


def _newest(store: CommittedTables) -> DataFrame:
    return store.read("trips", T.StructType([*CLEAN_SCHEMA, PUBLISHED]), newest=True)


def run_trip_clean_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    store = publish_trips(spark, trip_records(spark, data_dir), workspace(spark, "clean-trips"))
    return published_trips(store).withColumn("reason", F.lit(None).cast("string")).unionByName(quarantined_trips(store))


TRIP_CLEAN_PUBLISH_SQL = """
select VendorID as vendor_id, PULocationID as pickup_zone_id, DOLocationID as dropoff_zone_id,
       RatecodeID as rate_code_id, payment_type, tpep_dropoff_datetime as dropoff_datetime,
       tpep_pickup_datetime as pickup_datetime, trip_distance, passenger_count, total_amount,
       file_month as partition_date, count(*)::bigint as copies,
       case when tpep_pickup_datetime is null or tpep_dropoff_datetime is null then 'missing_time'
            when tpep_pickup_datetime < '2023-01-01' or tpep_pickup_datetime >= '2023-04-01' then 'outside_span'
            when tpep_dropoff_datetime < tpep_pickup_datetime then 'negative_duration' end as reason
from trip_records
group by VendorID, PULocationID, DOLocationID, RatecodeID, payment_type, tpep_dropoff_datetime, tpep_pickup_datetime,
         trip_distance, passenger_count, total_amount, file_month, store_and_fwd_flag, fare_amount, tip_amount
"""
