"""Jobs give the same tables when they run again, and when their input comes in pieces."""

import datetime as dt
import os
import pathlib

import pytest
from meterline.plans import trips as trip_jobs, zones as zone_jobs
from meterline.sources.tables import TRIP_FILE_SCHEMA, trip_records, zone_lookup
from meterline.streaming.trips import load_trip_files
from tests.conftest import data_dir


def test_a_month_can_be_refreshed_again(spark, scratch):
    raw, zones = trip_records(spark, data_dir("sf0.001")), zone_lookup(spark, data_dir("sf0.001"))
    runs = [sorted(map(str, zone_jobs.monthly_refresh(spark, raw, zones, "2023-01-01", scratch + "/refresh").collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]


def test_streamed_months_come_in_any_number_of_files(spark, scratch):
    """The folder's own name holds a month too; it must not be taken for a file's."""
    landing = scratch + "/2024-05-01"

    def land(name, n):
        rows = [(1, dt.datetime(2023, 1, 1 + i), None, 1.0, 1.0, 1.0, "N", 1, 2, 1, 1.0, 0.0, 1.0) for i in range(n)]
        spark.createDataFrame(rows, TRIP_FILE_SCHEMA).repartition(2).write.mode("overwrite").parquet(f"{landing}/{name}.parquet")

    def loaded():
        load_trip_files(spark, landing, scratch + "/trips", scratch + "/checkpoint", files_per_batch=1)
        table = trip_jobs.trips_table(spark, scratch + "/trips").read()
        return {r.partition_date: r["count"] for r in table.groupBy("partition_date").count().collect()}

    land("yellow_2023-01", 7)
    land("yellow_2023-02", 3)
    assert loaded() == {"2023-01": 7, "2023-02": 3}
    land("green_2023-01", 5)
    assert loaded() == {"2023-01": 12, "2023-02": 3}
    land("yellow_2023-02", 0)
    assert loaded() == {"2023-01": 12}


def test_file_names_are_kept_as_they_are(spark, scratch):
    from meterline.sources.folders import poll_folder

    names = ["a+b.json", "x%20y.json", "50%.json", "two words.json"]
    os.makedirs(scratch + "/inbox")
    for name in names:
        with open(os.path.join(scratch, "inbox", name), "w") as f:
            f.write("{}")
    assert sorted(r.file_name for r in poll_folder(spark, scratch + "/inbox", "box", 1).collect()) == sorted(names)
