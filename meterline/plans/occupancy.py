"""How many trips are under way at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.plans.publish import TRIP_CLEAN_PUBLISH_SQL, clean_trips
from meterline.plans.weekly import REPORT_END, REPORT_START
from meterline.sources.tables import trip_records


def trips_in_progress(trips: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Per clock hour from ``start`` to ``end``: the ``peak`` of trips under way, when it was first reached, and taxi hours.

    A trip is under way from its pickup up to, not including, its dropoff. Pickups and dropoffs become changes of a running
    number, added up per moment before they are shuffled. Each minute is summed up by itself; only the minutes of the
    calendar, whose number does not depend on the trips, are then put in one order.
    """
    first, last = [F.lit(t).cast("timestamp_ntz") for t in (start, end)]
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    changes = trips.where((dropoff > pickup) & (dropoff > first)).select(F.explode(F.array(
        F.struct(F.greatest(pickup, first).alias("moment"), F.lit(1).alias("change")),
        F.struct(dropoff.alias("moment"), F.lit(-1).alias("change")))).alias("c")).select("c.*")
    minutes = trips.sparkSession.range(1).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias("moment"), F.lit(0).alias("change"))
    moments = changes.unionAll(minutes).where(F.col("moment") < last).groupBy("moment").agg(F.sum("change").alias("change")) \
        .withColumn("hour_start", F.to_date("moment").cast("timestamp_ntz") + F.expr("make_dt_interval(0, hour(moment))")) \
        .withColumn("minute", F.minute("moment"))
    rest = F.expr("60000000 - CAST(1000000 * extract(SECOND FROM moment) AS BIGINT)")  # microseconds to the minute's end
    within = Window.partitionBy("hour_start", "minute").orderBy("moment")
    earlier = Window.orderBy("hour_start", "minute").rowsBetween(Window.unboundedPreceding, -1)
    by_minute = moments.withColumn("level", F.sum("change").over(within)).groupBy("hour_start", "minute").agg(
        F.max("level").alias("top"), F.min_by("moment", F.struct(-F.col("level"), "moment")).alias("top_at"),
        F.sum("change").alias("change"), F.sum(F.col("change") * rest).alias("time")) \
        .withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    top = F.col("before") + F.col("top")
    return by_minute.groupBy("hour_start").agg(
        F.max(top).alias("peak"), F.min_by("top_at", F.struct(-top, "top_at")).alias("peak_at"),
        (F.sum(F.col("before") * 60_000_000 + F.col("time")) / 3_600_000_000).alias("taxi_hours"))


def run_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_in_progress(clean_trips(trip_records(spark, data_dir)).where("reason IS NULL"))


TRIPS_IN_PROGRESS_SQL = f"""
with t as (select * from ({TRIP_CLEAN_PUBLISH_SQL}) where reason is null and dropoff_datetime > pickup_datetime),
c as (select pickup_datetime as m, 1 as c from t
      union all select dropoff_datetime, -1 from t
      union all select unnest(generate_series(timestamp '2023-01-01', timestamp '2023-03-31 23:00', interval 1 hour)), 0),
s as (select m, sum(c) as c from c where m < timestamp '2023-04-01' group by m),
r as (select m, sum(c) over (order by m) as n, coalesce(lead(m) over (order by m), timestamp '2023-04-01') as until from s)
select date_trunc('hour', m)::timestamp as hour_start, max(n)::bigint as peak, arg_max(m, (n, -epoch_us(m))) as peak_at,
       (sum(n * (epoch_us(until) - epoch_us(m))) / 3.6e9)::double as taxi_hours
from r group by 1
"""
