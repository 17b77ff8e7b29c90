"""Stopped landing streams, restored tables, and edge inputs of the loading jobs."""

from __future__ import annotations

import datetime as dt
import os
import pathlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cabflow.plans import ingest, jobs, marts, reports, staging
from tests.conftest import tables

FIELDS = {"VendorID": pa.int32(), "tpep_pickup_datetime": pa.timestamp("us"), "tpep_dropoff_datetime": pa.timestamp("us"),
          "passenger_count": pa.int64(), "trip_distance": pa.float64(), "RatecodeID": pa.int64(), "store_and_fwd_flag": pa.string(),
          "PULocationID": pa.int32(), "DOLocationID": pa.int32(), "payment_type": pa.int64(), "fare_amount": pa.float64(),
          "tip_amount": pa.float64(), "total_amount": pa.float64()}


def land(folder, name, days, arrived):
    """A made-up landing file with one trip a day, and its first trip twice."""
    trips = [(1, d, d + dt.timedelta(minutes=12), 1, 2.5, 1, "N", 7, 9, 1, 10.0, 2.0, 12.0) for d in [*days[:1], *days]]
    table = pa.table({k: pa.array([t[i] for t in trips], v) for i, (k, v) in enumerate(FIELDS.items())})
    pq.write_table(table, folder / name)
    os.utime(folder / name, (arrived, arrived))


@pytest.fixture
def landing(tmp_path):
    day = lambda m, d: dt.datetime(2024, m, d, 8)
    land(tmp_path, "trips_2024-06_v1.parquet", [day(6, 1), day(6, 2)], 1_720_000_000)
    land(tmp_path, "trips_2024-07_v1.parquet", [day(7, 1), day(6, 3)], 1_723_000_000)
    land(tmp_path, "trips_2024-08_v1.parquet", [], 1_726_000_000)
    return str(tmp_path)


def test_no_month_is_missing_before_the_first_is_due(spark):
    manifest = spark.read.parquet(tables("sf0.001") + "/landing_files.parquet").limit(0)
    due = lambda *day: [r.year_month for r in ingest.missing_months(manifest, dt.datetime(*day)).orderBy("year_month").collect()]
    assert (due(2024, 1, 10), due(2023, 5, 1), due(2024, 2, 1), due(2024, 2, 28)) == ([], [], ["2024-01"], ["2024-01", "2024-02"])



def test_rollup_agrees_with_the_daily_mart_unless_changed(spark):
    stg = staging.clean_trips(jobs.raw_table(spark, tables("sf0.001")))
    rollup, daily = reports.staging_month_rollup(stg), marts.daily_summary(stg)
    assert rollup.count() > 4 and reports.disagreeing_months(rollup, daily).count() == 0
    assert reports.disagreeing_months(rollup, daily.where("trip_date != '2024-02-03'")).count() == 1
