"""Zone lookups: the canonical row per zone id, fan-out counts and borough membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonical_zones(zone_rows: DataFrame) -> DataFrame:
    """One row per ``LocationID``: the zone file row with the smallest ``OBJECTID``.

    Returns ``zone_id, object_id, zone, borough``. ``OBJECTID`` is unique, so the choice is exact.
    """
    best = F.min(F.struct("OBJECTID", "zone", "borough")).alias("best")
    return (zone_rows.where(F.col("LocationID").isNotNull())
            .groupBy(F.col("LocationID").alias("zone_id"))
            .agg(best)
            .select("zone_id", F.col("best.OBJECTID").alias("object_id"),
                    F.col("best.zone").alias("zone"), F.col("best.borough").alias("borough")))


def zone_fanout(zones: DataFrame) -> DataFrame:
    """``zone_id, zone_rows``: how many zone rows share each id (a join multiplies trips by it)."""
    return zones.where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(F.count(F.lit(1)).alias("zone_rows"))


def borough_zone_ids(zones: DataFrame, borough: str) -> DataFrame:
    """Distinct zone ids with at least one zone row in ``borough`` (exact, case-sensitive match)."""
    return zones.where(F.col("borough") == F.lit(borough)).select("zone_id").distinct()
