"""Streaming trip jobs: loading monthly files into the trips table, hourly pickups per zone,
and the weekly totals summary, all restartable from their checkpoints.

No watermark is set: rows arriving late for a week or hour still update it. The running
aggregates live in the streaming state (keyed by week, or by zone and hour, so their size
follows the calendar, not the trip volume); each micro-batch emits only the keys it
changed, and those are upserted into the stored results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.timeparts import round_half_even, week_start
from meterline.operators.calendar import week_keys
from meterline.operators.keyed import upsert_by_key
from meterline.plans.trips import trips_table
from meterline.plans.weekly import WEEKLY_SCHEMA, weekly_summary
from meterline.sources.tables import TRIP_FILE_SCHEMA, TRIP_RECORDS_SCHEMA, trips_view
from meterline.streaming.common import latest_per_key, read_batches, run_to_end, write_batch

# A landed file, or the folder that holds its parts, is named ``<feed>_<YYYY-MM>.parquet``.
MONTH_IN_NAME = r"([0-9]{4}-[0-9]{2})\.parquet(?:/[^/]*)?$"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
ZONE_HOUR_SCHEMA = "pickup_zone_id int, hour_start timestamp_ntz, num_trips long"


def trip_record_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Trip rows (with their file month) as files land."""
    return (spark.readStream.schema(TRIP_RECORDS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(landing))


def load_trip_files(spark: SparkSession, landing: str, table_location: str, checkpoint: str,
                    files_per_batch: int = 10_000) -> None:
    """Replace the months whose files have arrived since the last run.

    The stream only tells which months changed. Each of them is then loaded from all of its landed
    files, so a month may come in several files and batches, and one whose files are empty is cleared.
    A batch reads only names, and takes many, as each batch loads its months whole.
    """
    arrivals = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", files_per_batch).load(landing)
                .select(F.regexp_extract("path", MONTH_IN_NAME, 1).alias("month")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        months = sorted(r["month"] for r in batch.where("month != ''").distinct().collect())
        landed = (session.read.schema(TRIP_FILE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
                  .withColumn("file_month", F.regexp_extract(F.col("_metadata.file_path"), MONTH_IN_NAME, 1))
                  .where(F.col("file_month").isin(months)))
        filled = {r["file_month"] for r in landed.select("file_month").distinct().collect()}
        trips_table(session, table_location).replace_partitions(trips_view(landed), clear=[m for m in months if m not in filled])

    q = (arrivals.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def zone_hour_counts(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Running pickups per (zone, hour); every batch appends the totals it changed to a log."""
    p = F.col("tpep_pickup_datetime")
    hour = F.make_timestamp_ntz(F.year(p), F.month(p), F.dayofmonth(p), F.hour(p), F.lit(0), F.lit(0))
    counts = (stream.where(F.col("PULocationID").isNotNull() & p.isNotNull())
              .groupBy(F.col("PULocationID").alias("pickup_zone_id"), hour.alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("num_trips")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_path, batch_id)

    q = (counts.writeStream.outputMode("update").foreachBatch(per_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)


def read_zone_hour_counts(spark: SparkSession, log_path: str) -> DataFrame:
    log = read_batches(spark, log_path, ZONE_HOUR_SCHEMA)
    return latest_per_key(log, ["pickup_zone_id", "hour_start"], ["num_trips"])


def weekly_totals_stream(spark: SparkSession, stream: DataFrame, summary_root: str, checkpoint: str,
                         start: str, end: str) -> None:
    """Keep the weekly summary current as trips arrive: changed weeks are upserted per batch."""
    weeks = week_keys(start, end)
    lo = dt.datetime.fromisoformat(weeks[0])
    hi = dt.datetime.fromisoformat(weeks[-1]) + dt.timedelta(days=7)
    p = F.col("tpep_pickup_datetime")
    running = (stream.where((p >= F.lit(lo)) & (p < F.lit(hi)))
               .groupBy(F.date_format(week_start(p), "yyyy-MM-dd").alias("period"))
               .agg(F.count("VendorID").alias("n"), F.sum("total_amount").alias("amount"),
                    F.sum("trip_distance").alias("distance"), F.sum("passenger_count").alias("passengers")))
    summary = weekly_summary(spark, summary_root)
    if summary.current_path() is None:
        zeros = spark.createDataFrame([(w, 0, 0.0, 0.0, 0) for w in weeks], WEEKLY_SCHEMA)
        summary.write(zeros)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "period", F.col("n").cast("long").alias("num_trips"),
            F.coalesce(round_half_even(F.col("amount")), F.lit(0.0)).alias("total_amount"),
            F.coalesce(round_half_even(F.col("distance")), F.lit(0.0)).alias("trip_distance"),
            F.coalesce(F.col("passengers"), F.lit(0.0)).cast("long").alias("passenger_count"))
        merged = upsert_by_key(summary.read(), rows, ["period"])
        summary.write(merged.repartition(1).sortWithinPartitions("period"))

    q = (running.writeStream.outputMode("update").foreachBatch(per_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
