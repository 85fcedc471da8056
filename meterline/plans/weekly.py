"""Weekly trip totals kept as one summary keyed by week, and weekly pickups per zone.

A trip belongs to the Sunday-started week P when P <= pickup < P + 7 days, whatever file
it came in. The summary is upserted per week: recomputed weeks replace their rows and
the rest are kept. It is stored as CSV with a header, ordered by period, in committed
versions, so a failed run never loses the previous summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.timeparts import round_half_even, week_start
from meterline.operators.calendar import week_keys
from meterline.operators.keyed import upsert_by_key
from meterline.operators.partitioned import PartitionedTable
from meterline.operators.versioned import VersionedSummary
from meterline.plans.trips import load_trip_month
from meterline.session import workspace
from meterline.sources.tables import trip_records, trips_view

REPORT_START = "2023-01-01"
REPORT_END = "2023-04-01"

WEEKLY_SCHEMA = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("num_trips", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("passenger_count", T.LongType()),
])


def weekly_totals(spark: SparkSession, trips: DataFrame, weeks: list[str], first_day: int = 0) -> DataFrame:
    """Totals for each week start in ``weeks`` (``YYYY-MM-DD``); a week with no trips gives zeros."""
    if not weeks:
        return spark.createDataFrame([], WEEKLY_SCHEMA)
    days = sorted(dt.date.fromisoformat(w) for w in weeks)
    lo, hi = dt.datetime.combine(days[0], dt.time()), dt.datetime.combine(days[-1] + dt.timedelta(days=7), dt.time())
    p = F.col("pickup_datetime")
    wanted = F.broadcast(spark.createDataFrame([(d,) for d in days], "period date"))
    per_week = (trips.where((p >= F.lit(lo)) & (p < F.lit(hi)))
                .withColumn("period", week_start(p, first_day))
                .groupBy("period")
                .agg(F.count("vendor_id").alias("n"), F.sum("total_amount").alias("amount"),
                     F.sum("trip_distance").alias("distance"), F.sum("passenger_count").alias("passengers")))
    j = wanted.join(per_week, "period", "left")
    return j.select(
        F.date_format("period", "yyyy-MM-dd").alias("period"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("num_trips"),
        F.coalesce(round_half_even(F.col("amount")), F.lit(0.0)).alias("total_amount"),
        F.coalesce(round_half_even(F.col("distance")), F.lit(0.0)).alias("trip_distance"),
        F.coalesce(F.col("passengers"), F.lit(0.0)).cast("long").alias("passenger_count"))


def weekly_summary(spark: SparkSession, root: str) -> VersionedSummary:
    return VersionedSummary(spark, root, WEEKLY_SCHEMA)


def refresh_weekly_summary(spark: SparkSession, trips: DataFrame, summary: VersionedSummary,
                           weeks: list[str]) -> DataFrame:
    """Recompute ``weeks`` and upsert them into the summary, keeping every other week."""
    new_rows = weekly_totals(spark, trips, weeks)
    merged = upsert_by_key(summary.read(), new_rows, ["period"])
    summary.write(merged.repartition(1).sortWithinPartitions(F.asc_nulls_last("period")))
    return summary.read()


def reload_month(table: PartitionedTable, summary: VersionedSummary, file_rows: DataFrame, month: str) -> DataFrame:
    """Replace a month of the trips table, then recompute the weeks of the summary that this affects.

    Those are the weeks in which the month's old or new file has a pickup, wherever they lie. They are noted down before
    the month changes, so that a run which breaks off leaves them to the next one. Returns the summary with ``recomputed``.
    """
    spark = table.spark
    pending = VersionedSummary(spark, summary.root + "-pending", T.StructType([T.StructField("period", T.StringType())]), "parquet")
    old = table.read().where(F.col(table.partition_col) == month).select("pickup_datetime")
    both = old.unionAll(file_rows.select(F.col("tpep_pickup_datetime").cast("timestamp_ntz")))
    weeks = both.select(F.date_format(week_start(F.col("pickup_datetime")), "yyyy-MM-dd").alias("period")).unionAll(pending.read())
    pending.write(weeks.distinct().join(summary.read().select("period"), "period", "left_semi"))
    load_trip_month(table, file_rows, month)
    affected = sorted(r["period"] for r in pending.read().collect())
    found = refresh_weekly_summary(spark, table.read(), summary, affected) if affected else summary.read()
    pending.write(spark.createDataFrame([], pending.schema))
    return found.withColumn("recomputed", F.col("period").isin(affected))


def zone_week_rolling(spark: SparkSession, trips: DataFrame, start: str = REPORT_START, end: str = REPORT_END,
                      window_weeks: int = 4) -> DataFrame:
    """Weekly pickups per zone with a trailing average over this week and the previous ones.

    Every zone with a pickup in the calendar gets every week; the weeks are generated per
    zone with ``sequence`` and looked up in the zone's own counts, so the trips are read once.
    """
    keys = week_keys(start, end)
    first, last = dt.date.fromisoformat(keys[0]), dt.date.fromisoformat(keys[-1])
    lo, hi = dt.datetime.combine(first, dt.time()), dt.datetime.combine(last + dt.timedelta(days=7), dt.time())
    p = F.col("pickup_datetime")
    counts = (trips.where(F.col("pickup_zone_id").isNotNull() & (p >= F.lit(lo)) & (p < F.lit(hi)))
              .groupBy("pickup_zone_id", week_start(p).alias("period"))
              .agg(F.count(F.lit(1)).alias("num_trips")))
    weeks = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
    by_week = F.map_from_entries(F.collect_list(F.struct(F.col("period").cast("date"), "num_trips")))
    full = counts.groupBy("pickup_zone_id").agg(by_week.alias("by_week")) \
        .select("pickup_zone_id", "by_week", F.explode(weeks).alias("period")) \
        .select("pickup_zone_id", "period", F.coalesce(F.try_element_at("by_week", "period"), F.lit(0)).alias("num_trips"))
    w = Window.partitionBy("pickup_zone_id").orderBy("period").rowsBetween(-(window_weeks - 1), 0)
    return full.select("pickup_zone_id", F.date_format("period", "yyyy-MM-dd").alias("period"), "num_trips",
                       F.avg("num_trips").over(w).alias("rolling_avg_4w"))


def run_weekly_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = trips_view(trip_records(spark, data_dir))
    summary = weekly_summary(spark, workspace(spark, "weekly-totals") + "/trips_by_week")
    return refresh_weekly_summary(spark, trips, summary, week_keys(REPORT_START, REPORT_END))


def run_zone_week_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_week_rolling(spark, trips_view(trip_records(spark, data_dir)))


_WEEKS_SQL = """
select strftime(w, '%Y-%m-%d') as period, w as p0, w + interval 7 day as p1
from (select unnest(generate_series(timestamp '2023-01-01', timestamp '2023-03-19', interval 7 day)) as w)
"""

WEEKLY_TRIP_TOTALS_SQL = f"""
with weeks as ({_WEEKS_SQL})
select weeks.period, count(t.VendorID)::bigint as num_trips,
       coalesce(round_even(sum(t.total_amount) * 100, 0) / 100, 0.0) as total_amount,
       coalesce(round_even(sum(t.trip_distance) * 100, 0) / 100, 0.0) as trip_distance,
       coalesce(trunc(sum(t.passenger_count)), 0)::bigint as passenger_count
from weeks left join trip_records t
  on t.tpep_pickup_datetime >= weeks.p0 and t.tpep_pickup_datetime < weeks.p1
group by 1
"""

ZONE_WEEK_ROLLING_SQL = f"""
with weeks as ({_WEEKS_SQL}),
c as (select weeks.period, t.PULocationID as z, count(*) as n from trip_records t
      join weeks on t.tpep_pickup_datetime >= weeks.p0 and t.tpep_pickup_datetime < weeks.p1
      where t.PULocationID is not null group by 1, 2),
g as (select distinct c.z, weeks.period from c, weeks),
f as (select g.z, g.period, coalesce(c.n, 0) as n from g left join c on g.z = c.z and g.period = c.period)
select z as pickup_zone_id, period, n::bigint as num_trips,
       avg(n) over (partition by z order by period rows between 3 preceding and current row) as rolling_avg_4w
from f
"""
