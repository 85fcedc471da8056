"""Jobs that go on from stored state, on rows made up for the tests and on the tables in pieces."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from meterline.operators.versioned import VersionedSummary
from meterline.plans import durations, polls, records, trips, weekly
from meterline.sources.tables import read_table, trip_records, trips_view
from tests.conftest import data_dir
from tests.oracle import assert_same

DOCS = {"1": {"a": {"n": 1}, "b": {"x": None}, "d": {"v": [1, 2]}}, "2": {"a": {"n": 1.0}, "b": {}, "c": {}},
        "4": {"b": {}, "c": {"k": "1.0"}, "d": {"v": [1, 2]}}, "5": {"a": {"n": 1}, "b": {"z": 1, "y": 10}, "c": {"k": "1"}, "d": {"v": [2, 1]}},
        "6": {"b": {"y": 1e1, "z": 1}, "d": {"v": [2, 1]}}}
HISTORY = {("a", 1, "1", "4"), ("a", 2, "5", "6"), ("b", 1, "1", "2"), ("b", 2, "2", "5"), ("b", 3, "5", None), ("c", 1, "2", "4"),
           ("c", 2, "4", "5"), ("c", 3, "5", "6"), ("d", 1, "1", "2"), ("d", 2, "4", "5"), ("d", 3, "5", None)}


def test_json_values_compare_by_value():
    def value(text):
        return records.json_value(json.loads(text, parse_int=Decimal, parse_float=Decimal))

    assert value('{"b": 1.50, "a": [1e2, -0]}') == value('{"a":[100,0.0],"b":15e-1}')
    long = "1234567890123456789012345678901234567890"
    assert len({value(x) for x in ("1", '"1"', "true", "null", "[1]", long, long[:-1] + "1", '{"a": null}', "{}")}) == 9


def test_launch_record(spark):
    found = [("launches", 1, {"id": "l1", "rocket": "r1", "success": True, "payloads": ["p", "p"]}),
             ("launches", 2, {"id": "l1", "rocket": "r1", "success": False, "payloads": ["p"]}), ("launches", 3, {"id": "l2", "rocket": "r1", "success": None}),
             ("launches", 4, {"id": "l3", "rocket": "r9", "upcoming": True, "success": True, "payloads": ["p"]}), ("launches", 5, {"id": 5, "rocket": "r1"}),
             ("launches", 6, {"id": "l4"}), ("rockets", 7, {"id": "r1", "name": "One"}), ("rockets", 8, {"id": "r2", "name": None})]
    current = spark.createDataFrame([(c, n, d["id"] if isinstance(d["id"], str) else str(d["id"]), json.dumps(d)) for c, n, d in found],
                                    "collection string, record_id long, id string, body string")
    assert {tuple(r) for r in records.launch_record(current).collect()} == {
        ("r1", "One", 0, 2, 0, 1, 0.0, 1), ("r2", None, 0, 0, 0, 0, None, 0), ("r9", None, 1, 0, 0, 0, None, 0)}


@pytest.mark.parametrize("cuts", [[1000], [0, 1, 3, 1000, 1000]])
def test_poll_log_in_any_number_of_runs(spark, scratch, cuts):
    d = data_dir("odd")
    listings = read_table(spark, d, "request_listings")
    for cut in cuts:
        store = polls.log_polls(spark, listings.where(F.col("poll_no") <= cut), scratch + "/polls")
    assert_same(polls.poll_log(store), d, polls.REQUEST_POLL_LOG_SQL)


def test_polls_without_rows_saw_an_empty_folder(spark, scratch):
    rows = [("box", n, "a.json", True, 1.0) for n in (1, 2, 5)] + [("box", 5, "b.json", True, 1.0)]
    listings = spark.createDataFrame(rows, "inbox string, poll_no long, file_name string, is_file boolean, mtime double")
    for cut in (2, 5):
        store = polls.log_polls(spark, listings.where(F.col("poll_no") <= cut), scratch + "/polls")
    assert sorted(tuple(r)[1:] for r in polls.poll_log(store).collect()) == [
        (1, 1, 1, 0, 0, 1), (2, 1, 0, 0, 0, 0), (3, 0, 0, 0, 1, 0), (4, 0, 0, 0, 0, 0), (5, 2, 2, 0, 0, 1)]


def test_a_reload_that_breaks_off_leaves_its_weeks_to_the_next(spark, scratch, monkeypatch):
    raw_trips = trip_records(spark, data_dir("sf0.001"))
    table, summary = trips.trips_table(spark, scratch + "/trips"), weekly.weekly_summary(spark, scratch + "/weeks")
    table.replace_partitions(trips_view(raw_trips))
    weeks = weekly.week_keys(weekly.REPORT_START, weekly.REPORT_END)
    weekly.refresh_weekly_summary(spark, table.read(), summary, weeks)
    nothing = trips.month_file_rows(raw_trips, "2023-02").limit(0)
    write = VersionedSummary.write

    def broken(found, rows):
        if found.root == summary.root:
            raise OSError("disk full")
        return write(found, rows)

    monkeypatch.setattr(VersionedSummary, "write", broken)
    with pytest.raises(OSError):
        weekly.reload_month(table, summary, nothing, "2023-02")
    monkeypatch.setattr(VersionedSummary, "write", write)
    found = {r.period: r for r in weekly.reload_month(table, summary, nothing, "2023-02").collect()}
    want = {r.period: r for r in weekly.weekly_totals(spark, table.read(), weeks).collect()}
    assert {k: tuple(r)[:5] for k, r in found.items()} == {k: tuple(r) for k, r in want.items()}
    assert found["2023-02-12"].recomputed and not all(r.recomputed for r in found.values())


def test_median_of_few_and_of_far_apart_durations(spark):
    start = dt.datetime(2023, 3, 26, 1)
    rows = [(z, 2, start, start + dt.timedelta(seconds=s)) for z, found in {1: [5], 3: [0, 0.5], 4: [1, 100, 10_000, 90_000_000], 5: [7, 7, 7, 80]}.items()
            for s in found] + [(6, 2, start, None), (6, 2, start, start - dt.timedelta(1)), (None, 2, start, start)]
    table = spark.createDataFrame(rows, "pickup_zone_id int, dropoff_zone_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert {r.pickup_zone_id: (r.num_trips, r.median_seconds) for r in durations.zone_pair_durations(table).collect()} == {
        1: (1, 5.0), 3: (2, 0.25), 4: (4, 5050.0), 5: (4, 7.0)}
