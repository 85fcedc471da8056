"""Small tables built here, with nulls, duplicate zone ids, week edges and rounding ties."""

import datetime as dt

import pytest

from meterline.operators.calendar import month_keys, week_keys
from meterline.plans import profiles, trips as trip_jobs, weekly, zones as zone_jobs
from meterline.sources.tables import TRIP_FILE_SCHEMA, TRIPS_SCHEMA

# Made-up zone and trip rows for the test.
ZONES = [
    (1, "Alpha", "North", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)))"),
    (2, "Beta", "North", None),
    (3, "Gamma", "South", "POLYGON ((0 0, 9 0, 9 9, 0 0), (5 1, 7 1, 7 3, 5 1))"),
    (4, "Delta", "North", "MULTIPOLYGON (((2 2, 3 2, 3 3, 2 2)))"),
    (4, "Delta", "North", "MULTIPOLYGON (((4 4, 5 4, 5 5, 4 4)))"),
    (5, "Idle", "North", "MULTIPOLYGON (((6 6, 7 6, 7 7, 6 6)))"),
]

T = dt.datetime
TRIPS = [
    (1, 1, T(2023, 1, 1, 0, 0, 0), 1.5, 1.0, 10.25, "2023-01"),
    (None, 1, T(2023, 1, 7, 23, 59, 59), 2.0, None, 5.5, "2023-01"),
    (2, 2, T(2023, 1, 8, 0, 0, 0), 0.125, 2.0, -3.0, "2023-01"),
    (1, 4, T(2023, 1, 9, 8, 15, 0), 3.0, 1.5, 20.0, "2023-01"),
    (1, 3, T(2023, 1, 9, 8, 45, 0), 1.0, 1.0, 7.0, "2023-01"),
    (2, 99, T(2023, 1, 10, 12, 0, 0), 4.0, 3.0, 12.0, "2023-01"),
    (1, 1, T(2023, 1, 3, 9, 0, 0), 0.5, 1.0, 4.0, "2023-02"),
    (1, None, T(2023, 3, 28, 10, 0, 0), 1.0, 1.0, 6.0, "2023-03"),
]


@pytest.fixture
def zones(spark):
    return spark.createDataFrame(ZONES, "zone_id int, zone string, borough string, geometry string")


@pytest.fixture
def trips(spark):
    rows = [(v, z, None, None, None, None, p, d, pc, amt, m) for v, z, p, d, pc, amt, m in TRIPS]
    return spark.createDataFrame(rows, TRIPS_SCHEMA)


def test_zone_stats_fan_out_over_duplicate_ids(trips, zones):
    got = {(r.zone, r.geometry[-11:], r.num_trips) for r in zone_jobs.zone_trip_stats(trips, zones, "North").collect()}
    assert got == {("Alpha", "1 1, 0 0)))", 3), ("Delta", "3 3, 2 2)))", 1), ("Delta", "5 5, 4 4)))", 1)}


def test_weekly_totals_edges(spark, trips):
    rows = {r.period: tuple(r)[1:] for r in
            weekly.weekly_totals(spark, trips, week_keys("2023-01-01", "2023-04-01")).collect()}
    assert len(rows) == 12
    assert rows["2023-01-01"] == (2, 19.75, 4.0, 2)
    assert rows["2023-01-08"] == (4, 36.0, 8.12, 7)
    assert all(v == (0, 0.0, 0.0, 0) for k, v in rows.items() if k not in ("2023-01-01", "2023-01-08"))


def test_profile_counts_each_zone_row(trips, zones):
    got = [tuple(r) for r in profiles.hourly_weekday_profile(trips, zones, "North", "2023-01-01", "2023-01-10")
           .collect()]
    assert got == [(0, 0, "Sunday", 2), (8, 1, "Monday", 2), (9, 2, "Tuesday", 1), (23, 6, "Saturday", 1)]


def test_reload_replaces_only_its_month(spark, scratch):
    table = trip_jobs.trips_table(spark, scratch + "/trips")
    rows = [(v, T(2023, 1, 1 + i), None, 1.0, 1.0, 1.0, "N", 1, 2, 1, 1.0, 0.0, 1.0) for i, v in enumerate([1, 2, None])]
    jan = spark.createDataFrame(rows, TRIP_FILE_SCHEMA)
    feb = spark.createDataFrame(rows[:2], TRIP_FILE_SCHEMA)
    trip_jobs.load_trip_months(table, {"2023-01": jan, "2023-02": feb})
    trip_jobs.load_trip_month(table, jan, "2023-01")
    assert table.read().groupBy("partition_date").count().orderBy("partition_date").collect() == [
        ("2023-01", 3), ("2023-02", 2)]
    trip_jobs.load_trip_month(table, spark.createDataFrame([], TRIP_FILE_SCHEMA), "2023-01")
    assert [tuple(r) for r in table.read().groupBy("partition_date").count().collect()] == [("2023-02", 2)]


def test_calendars():
    assert month_keys("2023-01-01", "2023-04-01") == ["2023-01-01", "2023-02-01", "2023-03-01"]
    weeks = week_keys("2023-01-01", "2023-04-01")
    assert len(weeks) == 12 and weeks[0] == "2023-01-01" and weeks[-1] == "2023-03-19"
    assert week_keys("2023-01-02", "2023-01-20") == ["2023-01-08"]


def _poll(spark, rows):
    return spark.createDataFrame(rows, "inbox string, poll_no bigint, polled_at timestamp_ntz, file_name string, "
                                       "is_file boolean, mtime double, body string")


def test_load_order_and_repeats_do_not_matter(spark, scratch):
    from meterline.sources.tables import trip_records
    from tests.conftest import data_dir
    raw = trip_records(spark, data_dir("sf0.001"))
    months = sorted(r[0] for r in raw.select("file_month").distinct().collect())
    results = []
    for k, order in enumerate([months, list(reversed(months)) + months[:1]]):
        table = trip_jobs.trips_table(spark, f"{scratch}/order-{k}")
        for m in order:
            trip_jobs.load_trip_month(table, trip_jobs.month_file_rows(raw, m), m)
        results.append(sorted(table.read().collect(), key=lambda r: tuple(str(x) for x in r)))
    assert results[0] == results[1]
    assert len(results[0]) == raw.count()
