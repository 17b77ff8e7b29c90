"""Traced rows, current trips, screened deliveries, busy taxis, unusual fares and the column catalogue against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from cabflow.plans import catalog, fleet, jobs, screening
from cabflow.plans.ingest import create_raw_table, read_raw_table
from cabflow.sources.raw import BUSINESS_KEY, RAW_COLUMNS
from tests.conftest import tables
from tests.test_deliveries import plainly_staged
from tests.test_loading_bruteforce import _files, _key, _raw_rows

FOLDERS = ["sf0.001", "odd"]
NOON = dt.datetime(2024, 5, 1, 12)


def firsts(rows):
    kept = {}
    for r in rows:
        kept.setdefault(_key(r), r)
    return kept


@pytest.mark.parametrize("folder", FOLDERS)
def test_rows_are_traced_as_in_a_file_by_file_load(spark, folder):
    plain = lambda v: None if v != v else v
    held = defaultdict(list)
    for t in _raw_rows(tables(folder)):
        held[_key(t)].append({**t, "by": None, "changed": None})
    times = defaultdict(int)
    for m, carried, rows in _files(tables(folder), "arrival"):
        for key, r in firsts(rows).items():
            times[key] += 1
            new = {c: r[c] for c in carried if c in RAW_COLUMNS}
            if key not in held:
                held[key].append({**dict.fromkeys(RAW_COLUMNS), **new, **dict(zip(BUSINESS_KEY, key)), "by": m["file_name"], "changed": None})
                continue
            for t in held[key]:
                if any(plain(t[c]) != v for c, v in new.items() if c not in BUSINESS_KEY):
                    t["changed"] = m["file_name"]
                t.update(new)
    expected = [(*key, t["by"], t["changed"], times[key], plainly_staged(t)) for key, ts in held.items() for t in ts]
    assert sorted(map(tuple, jobs.trace_trips_job(spark, tables(folder)).collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_a_trip_is_its_last_delivered_row(spark, folder):
    last = {}
    for m, _, rows in _files(tables(folder), "arrival"):
        for r in rows:
            last[_key(r)[:5]] = (m["file_name"], r["FILE_ROW"], r["TOTAL_AMOUNT"])
    expected = sorted(t[:2] for t in last.values() if t[2] is None or t[2] >= 0)
    assert sorted((r.SOURCE_FILE, r.FILE_ROW) for r in jobs.current_trips_job(spark, tables(folder)).collect()) == expected


def test_held_files_wait_for_their_release(spark, tmp_path):
    folder, live = tables("odd"), str(tmp_path / "raw")
    rows, manifest = jobs._landing(spark, folder)
    create_raw_table(spark, live, jobs._raw_rows_for_table(spark, folder))
    expected, seen = {}, []
    for m, carried, file_rows in _files(folder, "arrival"):
        trips = firsts(file_rows)
        own = sum(k[0] is not None and f"{k[0]:%Y-%m}" == m["year_month"] for k in trips)
        lost = sorted({c for month, columns in seen if month <= m["year_month"] for c in columns} - set(carried))
        seen.append((m["year_month"], carried))
        expected[m["file_name"]] = (len(trips), own, lost, "hold" if not trips or lost or own * 2 < len(trips) else "load")
    first = screening.load_screened(spark, live, rows, manifest).collect()
    assert {r.file_name: (r.delivered_trips, r.own_month_trips, r.lost_columns, r.decision) for r in first} == expected
    held = [name for name, e in expected.items() if e[3] == "hold"]
    before = read_raw_table(spark, live).count()
    again = screening.load_screened(spark, live, rows, manifest, tuple(held)).collect()
    assert sorted(r.file_name for r in again) == sorted(held) and all(r.loaded for r in again)
    assert read_raw_table(spark, live).count() >= before


def test_busy_taxis_count_each_moment_once(spark):
    at = lambda minutes, micros=0: NOON + dt.timedelta(minutes=minutes, microseconds=micros)
    trips = [(at(0), at(30)), (at(30), at(60)), (at(10), at(130)), (at(59, 999_999), at(60, 1)), (at(10), at(130))]
    rows = fleet.busy_taxis(spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")).orderBy("hour_start").collect()
    assert [(r.hour_start, r.peak_taxis) for r in rows] == [(at(0), 4), (at(60), 3), (at(120), 2)]
    assert [r.avg_taxis for r in rows] == pytest.approx([1 + 100 / 60 + 59.000001 / 3600, 2 + 1 / 3.6e9, 20 / 60], abs=1e-12)


def test_unusual_fares_match_least_squares(spark):
    rng = np.random.default_rng(5)
    rows = []
    for code, n in ((1, 400), (None, 60), (2, 40), (5, 9), (6, 1)):
        miles = np.full(n, 17.0) if code == 2 else rng.uniform(0.5, 20, n)
        minutes = miles * 3 if code is None else rng.integers(2, 60, n).astype(float)
        fares = 3 + 2.5 * miles + 0.5 * minutes + rng.normal(0, 0.5, n)
        fares[: n // 30] += 90
        rows += [(code, float(x), float(z), float(y)) for x, z, y in zip(miles, minutes, fares)]
    frame = spark.createDataFrame([(1, NOON, NOON + dt.timedelta(minutes=z), 1, 2, c, x, y) for c, x, z, y in rows] + [(1, NOON, NOON, 1, 2, 1, 1.0, None)],
                                  "vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pu_location_id int, do_location_id int, "
                                  "ratecode_id int, trip_distance double, fare_amount double")
    expected = []
    for code in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == code]
        x = np.array([[1, r[1], round(r[2] * 6e7) / 6e7] for r in own])
        y = np.array([r[3] for r in own])
        fitted = x @ np.linalg.lstsq(x, y, rcond=1e-9)[0]
        off = np.abs(y - fitted)
        expected += [(a, b) for a, b, o in zip(y, fitted, off) if o > 0.01 and o > 3 * np.sqrt(np.mean(off**2))]
    found = sorted((r.fare_amount, r.expected_fare) for r in fleet.unusual_fares(frame).collect())
    assert len(expected) > 10 and np.allclose(found, sorted(expected), atol=1e-6)


def test_columns_are_described(spark):
    day = dt.date(2024, 5, 1)
    df = spark.createDataFrame([(1, 0.0, "a", day), (1, -0.0, "A ", None), (None, float("nan"), "a", day)], "n int, x double, s string, d date")
    rows = [tuple(r) for r in catalog.describe_columns(df, "t").orderBy("position").collect()]
    midnight = dt.datetime(2024, 5, 1)
    assert rows == [("t", "n", 1, "int", 3, 1, 1, 1.0, 1.0, None, None), ("t", "x", 2, "double", 3, 1, 1, 0.0, 0.0, None, None),
                    ("t", "s", 3, "string", 3, 0, 2, None, None, None, None), ("t", "d", 4, "date", 3, 1, 1, None, None, midnight, midnight)]
    assert [tuple(r)[4:7] for r in catalog.describe_columns(df.limit(0), "t").collect()] == [(0, 0, 0)] * 4
