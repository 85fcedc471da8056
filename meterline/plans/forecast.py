"""Forecasts of the pickups per zone and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.timeparts import hour_of_day
from meterline.sources.tables import trip_records, trips_view, zone_lookup, zones_view

FORECAST_START = "2023-03-19"
HISTORY_WEEKS = 11  # whole weeks before the forecast that it learns from
HALF_LIFE = 4.0  # weeks after which past pickups count half
SLOTS = 7 * 24


def weekly_slots(trips: DataFrame, start: str, weeks: int) -> DataFrame:
    """Pickups ``n`` per ``zone_id``, ``week`` (0 begins at ``start``, earlier ones are negative) and hour ``slot`` of that week."""
    day = F.date_diff(F.to_date("pickup_datetime"), F.lit(start).cast("date"))
    return trips.where(day.between(-7 * weeks, 6) & F.col("pickup_zone_id").isNotNull()) \
        .groupBy(F.col("pickup_zone_id").alias("zone_id"), F.floor(day / 7).alias("week"),
                 (F.pmod(day, F.lit(7)) * 24 + hour_of_day(F.col("pickup_datetime"))).cast("int").alias("slot")) \
        .agg(F.count("*").alias("n"))


def expectations(counts: DataFrame, zones: DataFrame, week: int, weeks: int) -> DataFrame:
    """Two expectations for each zone and slot of ``week``, from earlier weeks alone, and the ``actual`` pickups.

    ``own`` is the weighted mean of the same zone and slot. ``typical`` spreads the zone's pickups over the week as those of
    the whole city are, which says more about zones with few trips.
    """
    past = range(week - weeks, week)
    weight = {w: 0.5 ** ((week - 1 - w) / HALF_LIFE) for w in past}
    share = F.pow(F.lit(0.5), (week - 1 - F.col("week")) / HALF_LIFE) / sum(weight.values())
    known = counts.where(F.col("week").between(past[0], week)).groupBy("zone_id", "slot").agg(
        F.sum(F.when(F.col("week") < week, F.col("n") * share)).alias("own"), F.sum(F.when(F.col("week") == week, F.col("n"))).alias("actual"))
    by_zone = known.groupBy("zone_id").agg(F.sum("own").alias("in_zone"))
    city = known.groupBy("slot").agg(F.sum("own").alias("in_slot")) \
        .withColumn("in_all", F.sum("in_slot").over(Window.partitionBy()))  # over the hours of one week
    grid = zones.select("zone_id").where("zone_id IS NOT NULL").distinct().withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    none = F.lit(0.0)
    return grid.join(known, ["zone_id", "slot"], "left").join(by_zone, "zone_id", "left").join(city, "slot", "left").select(
        "zone_id", "slot", F.coalesce("own", none).alias("own"),
        F.coalesce(F.try_divide(F.col("in_zone") * F.col("in_slot"), "in_all"), none).alias("typical"), F.coalesce("actual", F.lit(0)).alias("actual"))


def mixture(rows: DataFrame) -> tuple[float, float]:
    """The non-negative factors of ``own`` and ``typical`` whose sum comes closest to ``actual``, by least squares."""
    own, typical, actual = F.col("own"), F.col("typical"), F.col("actual")
    oo, ot, tt, oa, ta = [v or 0.0 for v in rows.agg(
        F.sum(own * own), F.sum(own * typical), F.sum(typical * typical), F.sum(own * actual), F.sum(typical * actual)).first()]
    spread = oo * tt - ot * ot
    if spread > 1e-9 * oo * tt:
        a, b = (oa * tt - ta * ot) / spread, (ta * oo - oa * ot) / spread
        if a >= 0 and b >= 0:
            return a, b
    alone = [(oa * oa / oo, oa / oo, 0.0)] if oo else []
    alone += [(ta * ta / tt, 0.0, ta / tt)] if tt else []
    return max(alone)[1:] if alone else (0.0, 0.0)


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, start: str = FORECAST_START, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """``forecast`` and ``actual`` pickups of every zone in every hour of the week from ``start``.

    The forecast mixes two expectations. How much each of them counts is learned on the last week before ``start``, which is
    forecast from the weeks before it; pickups from ``start`` on are only reported. Without earlier trips all forecasts are 0.
    """
    counts = weekly_slots(trips, start, weeks)
    a, b = mixture(expectations(counts, zones, -1, weeks - 1))
    hour = F.lit(start).cast("timestamp_ntz") + F.expr("make_dt_interval(0, slot)")
    return expectations(counts, zones, 0, weeks).select(
        "zone_id", hour.alias("hour_start"), (F.col("own") * a + F.col("typical") * b).alias("forecast"), "actual")


def run_zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_demand_forecast(trips_view(trip_records(spark, data_dir)), zones_view(zone_lookup(spark, data_dir)))
