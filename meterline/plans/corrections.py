"""Correcting stored request answers after a month of trips has been loaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators.partitioned import PartitionedTable
from meterline.operators.versioned import VersionedSummary
from meterline.plans.requests import (VERSION_KEY, answer_valid_requests, log_results, logged_results, newest_per_name, request_names,
                                      results_per_name)
from meterline.plans.trips import file_to_trips, load_trip_month
from meterline.session import workspace

NAME = ["inbox", "request_name"]
FIGURE = [*NAME, "hour_of_day", "day_of_week_num"]


def reload_month_and_correct(table: PartitionedTable, zones: DataFrame, validated: DataFrame, results: str,
                             file_rows: DataFrame, month: str) -> DataFrame:
    """Replace a month of the trips table and answer those requests again whose stored ``results`` (a log of them) count trips of
    its old or new file. Returns every figure that changed, with its old and new number of trips.

    The names of these requests are noted down before the month changes, so that a run which breaks off leaves them to the
    next one. All other results stay as they are stored.
    """
    spark = table.spark
    pending = VersionedSummary(spark, results + "-pending", T.StructType([T.StructField(c, T.StringType()) for c in NAME]), "parquet")
    named = request_names(validated)
    winners = named.join(newest_per_name(named), [*NAME, *VERSION_KEY[1:], "poll_no"], "left_semi")
    both = table.read().where(F.col(table.partition_col) == month).unionByName(table.conform(file_to_trips(file_rows, month)))
    touched = winners.join(answer_valid_requests(both, zones, winners).select(*VERSION_KEY).distinct(), VERSION_KEY, "left_semi")
    pending.write(touched.select(*NAME).unionByName(pending.read()).distinct())
    load_trip_month(table, file_rows, month)

    names, root = pending.read(), workspace(spark, "corrections")
    again = winners.join(names, NAME, "left_semi").drop("request_name")
    results_per_name(answer_valid_requests(table.read(), zones, again), again).write.parquet(f"{root}/answers")
    answers = spark.read.parquet(f"{root}/answers")
    old = logged_results(spark, results).join(names, NAME, "left_semi").select(*FIGURE, F.col("num_trips").alias("old"))
    new = answers.where("num_trips IS NOT NULL").select(*FIGURE, F.col("num_trips").alias("new"))
    old.join(new, FIGURE, "full").select(*FIGURE, F.coalesce("old", F.lit(0)).alias("old_trips"), F.coalesce("new", F.lit(0)).alias("new_trips")) \
        .where("old_trips != new_trips").write.parquet(f"{root}/changes")
    log_results(answers, results)
    pending.write(spark.createDataFrame([], pending.schema))
    return spark.read.parquet(f"{root}/changes")
