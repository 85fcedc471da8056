"""Monthly and weekly reporting calendars: whole periods between a start and an end date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def month_keys(start, end) -> list[str]:
    """``YYYY-MM-01`` keys of the whole months in [start, end)."""
    s, e = _date(start), _date(end)
    cur = dt.date(s.year, s.month, 1) if s.day == 1 else dt.date(s.year + s.month // 12, s.month % 12 + 1, 1)
    keys = []
    while True:
        nxt = dt.date(cur.year + cur.month // 12, cur.month % 12 + 1, 1)
        if nxt > e:
            return keys
        keys.append(cur.isoformat())
        cur = nxt


def week_keys(start, end, first_day: int = 0) -> list[str]:
    """Start dates of whole weeks in [start, end); ``first_day`` 0 is Sunday, 1 Monday, ..."""
    s, e = _date(start), _date(end)
    # Python weekday(): Monday = 0; convert to Sunday = 0.
    offset = (first_day - (s.weekday() + 1) % 7) % 7
    cur = s + dt.timedelta(days=offset)
    keys = []
    while cur + dt.timedelta(days=7) <= e:
        keys.append(cur.isoformat())
        cur += dt.timedelta(days=7)
    return keys


def weekly_calendar(spark: SparkSession, start, end, first_day: int = 0) -> DataFrame:
    """``period`` (date) and ``period_end`` (exclusive) of every whole week in [start, end)."""
    keys = week_keys(start, end, first_day)
    if not keys:
        return spark.createDataFrame([], "period date, period_end date")
    seq = F.sequence(F.lit(_date(keys[0])), F.lit(_date(keys[-1])), F.expr("INTERVAL 7 DAYS"))
    return (spark.range(1).select(F.explode(seq).alias("period"))
            .withColumn("period_end", F.date_add("period", 7)))


def monthly_calendar(spark: SparkSession, start, end) -> DataFrame:
    """``partition_key`` (YYYY-MM-01), ``month`` (YYYY-MM), ``window_start``, ``window_end`` of whole months."""
    keys = month_keys(start, end)
    if not keys:
        return spark.createDataFrame([], "partition_key string, month string, window_start date, window_end date")
    seq = F.sequence(F.lit(_date(keys[0])), F.lit(_date(keys[-1])), F.expr("INTERVAL 1 MONTH"))
    d = spark.range(1).select(F.explode(seq).alias("window_start"))
    return d.select(F.date_format("window_start", "yyyy-MM-dd").alias("partition_key"),
                    F.date_format("window_start", "yyyy-MM").alias("month"),
                    "window_start", F.add_months("window_start", 1).alias("window_end"))
