"""The forecast is compared with the mean of the last four weeks, and must not know the week that it forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.plans.forecast import run_zone_demand_forecast, zone_demand_forecast
from meterline.sources.tables import trip_records, trips_view, zone_lookup, zones_view
from tests.conftest import data_dir
from tests.oracle import duck

START = dt.datetime(2023, 3, 19)
PLAIN_SQL = """
select PULocationID, date_trunc('hour', tpep_pickup_datetime)::timestamp, count(*) from trip_records
where tpep_pickup_datetime >= '2023-02-19' and tpep_pickup_datetime < '2023-03-26' group by 1, 2
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_mean_of_four_weeks(spark, scale):
    found = run_zone_demand_forecast(spark, data_dir(scale)).collect()
    counts = {(z, h): n for z, h, n in duck(data_dir(scale)).execute(PLAIN_SQL).fetchall()}
    plain = {(r.zone_id, r.hour_start): sum(counts.get((r.zone_id, r.hour_start - dt.timedelta(weeks=w)), 0) for w in range(1, 5)) / 4 for r in found}
    assert len(plain) == len(found) == 168 * len({r.zone_id for r in found})
    assert all(r.actual == counts.get((r.zone_id, r.hour_start), 0) and 0 <= r.forecast < float("inf") for r in found)
    error = sum((r.forecast - r.actual) ** 2 for r in found) / sum((plain[r.zone_id, r.hour_start] - r.actual) ** 2 for r in found)
    assert error <= 0.9
    assert abs(sum(r.forecast for r in found) / sum(r.actual for r in found) - 1) <= 0.25


def test_later_trips_play_no_part(spark):
    trips, zones = trips_view(trip_records(spark, data_dir())), zones_view(zone_lookup(spark, data_dir()))
    whole = zone_demand_forecast(trips, zones).select("zone_id", "hour_start", F.round("forecast", 9))
    before = zone_demand_forecast(trips.where(F.col("pickup_datetime") < F.lit(START)), zones)
    assert whole.exceptAll(before.select("zone_id", "hour_start", F.round("forecast", 9))).isEmpty()
    assert before.agg(F.sum("actual")).first()[0] == 0


def test_no_trips(spark):
    trips, zones = trips_view(trip_records(spark, data_dir())).limit(0), zones_view(zone_lookup(spark, data_dir()))
    assert zone_demand_forecast(trips, zones).agg(F.max("forecast")).first()[0] == 0
