"""Data-quality audits of the monthly trip files: late rows, repeats, nulls and impossible times.

Each audit is one grouped aggregation per file month, computed in a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import TRIP_RECORDS_SCHEMA, trip_records

MONTH_COLUMN = "file_month"


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def late_row_audit(raw: DataFrame) -> DataFrame:
    """Rows per file whose pickup lies before or after the file's month, and rows with no pickup."""
    start = F.to_date(F.concat(F.col(MONTH_COLUMN), F.lit("-01"))).cast("timestamp_ntz")
    nxt = F.add_months(F.to_date(F.concat(F.col(MONTH_COLUMN), F.lit("-01"))), 1).cast("timestamp_ntz")
    p = F.col("tpep_pickup_datetime")
    return (raw.groupBy(MONTH_COLUMN)
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_if(p < start).alias("early_rows"),
                 _count_if(p >= nxt).alias("after_rows"),
                 _count_if(p.isNull()).alias("null_pickup_rows")))


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal), repeats and repeated groups per monthly file.

    Grouping on every column is the exact distinct; map-side combining collapses repeats
    before the shuffle, and the key spreads rows evenly whatever the month sizes.
    """
    cols = [f.name for f in TRIP_RECORDS_SCHEMA.fields]
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (groups.groupBy(MONTH_COLUMN)
            .agg(F.sum("copies").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 _count_if(F.col("copies") > 1).alias("repeated_groups"))
            .select(MONTH_COLUMN, "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeat_rows"), "repeated_groups"))


def quality_profile(raw: DataFrame) -> DataFrame:
    """Null count of every raw column per monthly file (NaN is a value, not a null)."""
    cols = [f.name for f in TRIP_RECORDS_SCHEMA.fields if f.name != MONTH_COLUMN]
    wide = raw.groupBy(MONTH_COLUMN).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[_count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)])
    long_form = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_count"))
                                    for i, c in enumerate(cols)])).alias("c")
    return (wide.select(MONTH_COLUMN, "row_count", long_form)
            .select(MONTH_COLUMN, "c.column_name", "c.null_count", "row_count"))


def time_anomalies(raw: DataFrame) -> DataFrame:
    """Per file: missing times, and otherwise negative, zero or over-a-day durations."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    missing = p.isNull() | d.isNull()
    return (raw.groupBy(MONTH_COLUMN)
            .agg(_count_if(~missing & (d < p)).alias("negative_duration"),
                 _count_if(~missing & (d == p)).alias("zero_duration"),
                 _count_if(~missing & (d > p + F.expr("INTERVAL 24 HOURS"))).alias("over_day"),
                 _count_if(missing).alias("missing_time")))


def speed_outliers(raw: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Per file: trips with both times, a positive duration and a non-null distance, and how
    many of them imply a speed above ``max_mph`` miles per hour (with the fastest speed)."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    # Wall-clock difference; no time zone is involved, so no daylight-saving shift.
    seconds = F.expr("timestampdiff(MICROSECOND, tpep_pickup_datetime, tpep_dropoff_datetime)") / 1e6
    checked = raw.where(p.isNotNull() & d.isNotNull() & F.col("trip_distance").isNotNull() & (d > p))
    mph = F.col("trip_distance") / (seconds / 3600.0)
    return (checked.groupBy(MONTH_COLUMN)
            .agg(F.count(F.lit(1)).alias("trips_checked"),
                 _count_if(mph > F.lit(max_mph)).alias("speed_outliers"),
                 F.max(mph).alias("max_mph")))


def run_trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_outliers(trip_records(spark, data_dir))


def run_late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_row_audit(trip_records(spark, data_dir))


def run_trip_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_audit(trip_records(spark, data_dir))


def run_trip_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_profile(trip_records(spark, data_dir))


def run_trip_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_anomalies(trip_records(spark, data_dir))


LATE_ROW_AUDIT_SQL = """
select file_month, count(*)::bigint as rows,
  count(*) filter (where tpep_pickup_datetime < strptime(file_month || '-01', '%Y-%m-%d'))::bigint as early_rows,
  count(*) filter (where tpep_pickup_datetime >= strptime(file_month || '-01', '%Y-%m-%d') + interval 1 month)::bigint
    as after_rows,
  count(*) filter (where tpep_pickup_datetime is null)::bigint as null_pickup_rows
from trip_records group by 1
"""

TRIP_DUPLICATE_AUDIT_SQL = """
with g as (select file_month, count(*) as copies from trip_records group by all_columns_placeholder)
select file_month, sum(copies)::bigint as rows, count(*)::bigint as distinct_rows,
       (sum(copies) - count(*))::bigint as repeat_rows, count(*) filter (where copies > 1)::bigint as repeated_groups
from g group by 1
""".replace("all_columns_placeholder", ", ".join(f.name for f in TRIP_RECORDS_SCHEMA.fields))

TRIP_QUALITY_PROFILE_SQL = "\nunion all\n".join(
    f"select file_month, '{c}' as column_name, count(*) filter (where \"{c}\" is null)::bigint as null_count, "
    f"count(*)::bigint as row_count from trip_records group by 1"
    for c in [f.name for f in TRIP_RECORDS_SCHEMA.fields if f.name != MONTH_COLUMN])

TRIP_TIME_ANOMALIES_SQL = """
select file_month,
  count(*) filter (where tpep_dropoff_datetime < tpep_pickup_datetime)::bigint as negative_duration,
  count(*) filter (where tpep_dropoff_datetime = tpep_pickup_datetime)::bigint as zero_duration,
  count(*) filter (where tpep_dropoff_datetime > tpep_pickup_datetime + interval 24 hour)::bigint as over_day,
  count(*) filter (where tpep_dropoff_datetime is null or tpep_pickup_datetime is null)::bigint as missing_time
from trip_records group by 1
"""

TRIP_SPEED_OUTLIERS_SQL = """
with c as (select file_month, trip_distance /
                  (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) * 3600e6 as mph
           from trip_records
           where tpep_pickup_datetime is not null and tpep_dropoff_datetime is not null
             and trip_distance is not null and tpep_dropoff_datetime > tpep_pickup_datetime)
select file_month, count(*)::bigint as trips_checked, count(*) filter (where mph > 100)::bigint as speed_outliers,
       max(mph) as max_mph
from c group by 1
"""
