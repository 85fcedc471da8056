"""Plan shape: filters reach the scan, zones are broadcast, no Python runs in the trip queries."""

import contextlib
import io

from meterline.plans import profiles, weekly, zones
from tests.conftest import data_dir


def plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_profile_pushes_time_filter_and_broadcasts_zones(spark):
    p = plan(profiles.run_hourly_weekday_profile(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in p
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_zone_stats_aggregates_before_join(spark):
    df = zones.run_zone_stats_all_boroughs(spark, data_dir("sf0.01"))
    p = plan(df)
    assert "ReadSchema: struct<PULocationID:int>" in p
    assert "Python" not in p


def test_weekly_totals_prunes_columns(spark):
    from meterline.operators.calendar import week_keys
    from meterline.sources.tables import trip_records, trips_view
    trips = trips_view(trip_records(spark, data_dir("sf0.01")))
    p = plan(weekly.weekly_totals(spark, trips, week_keys("2023-01-01", "2023-04-01")))
    assert "ReadSchema: struct<VendorID:int,tpep_pickup_datetime:timestamp_ntz,passenger_count:double," \
           "trip_distance:double,total_amount:double>" in p
    assert "LessThan(tpep_pickup_datetime,2023-03-26T00:00)" in p.replace(" ", "")
