"""Withdrawn, restated and reconciled deliveries against the file-by-file replay; publishing and reversals on hand-made rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from cabflow.plans import deliveries, jobs, quality, reversals
from cabflow.plans.ingest import create_raw_table, read_raw_table
from cabflow.sources.raw import RAW_COLUMNS, RAW_SCHEMA
from tests.conftest import tables
from tests.test_loading_bruteforce import OUT_COLS, _as_tuples, _files, _key, _minutes, _raw_rows, replay

NOON = dt.datetime(2024, 5, 1, 12)


def superseded(folder):
    names = {m["file_name"] for m, _, _ in _files(folder, "arrival")}
    return [n for n in names if "_v1" in n and n.replace("_v1", "_v2") in names]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_withdrawn_files_never_arrived(spark, folder):
    gone = superseded(tables(folder))
    expected, _ = replay(tables(folder), null_safe=True, order="arrival", without=gone)
    got = [r.asDict() for r in jobs.withdraw_deliveries_job(spark, tables(folder)).collect()]
    assert gone and _as_tuples(got, OUT_COLS) == _as_tuples(expected, OUT_COLS)


def plainly_staged(t):
    p, d = t["TPEP_PICKUP_DATETIME"], t["TPEP_DROPOFF_DATETIME"]
    return (None not in (p, d, t["TOTAL_AMOUNT"], t["TRIP_DISTANCE"], t["PASSENGER_COUNT"], t["PULOCATIONID"], t["DOLOCATIONID"])
            and t["TOTAL_AMOUNT"] >= 0 and 0.1 <= t["TRIP_DISTANCE"] <= 100 and d > p and 1 <= _minutes(p, d) <= 1440
            and dt.datetime(2024, 1, 1) <= p < dt.datetime(2026, 1, 1) and 1 <= t["PASSENGER_COUNT"] <= 6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatements_equal_the_table_at_every_cut_off(spark, folder):
    published = defaultdict(lambda: dt.datetime.min)
    for m, _, _ in _files(tables(folder), "arrival"):
        if m["version"] == 1:
            published[m["year_month"]] = max(published[m["year_month"]], m["arrived_at"])

    def figures(until, month):
        rows, _ = replay(tables(folder), null_safe=True, order="arrival", until=until)
        amounts = [t["TOTAL_AMOUNT"] for t in rows if plainly_staged(t) and f"{t['TPEP_PICKUP_DATETIME']:%Y-%m}" == month]
        return len(amounts), sum(amounts)

    rows = {r.year_month: r for r in jobs.monthly_restatements_job(spark, tables(folder)).collect()}
    assert set(rows) == set(published)
    for month, at in published.items():
        then, now, r = figures(at, month), figures(None, month), rows[month]
        assert (r.published_at, r.published_trips, r.current_trips, r.trips_change) == (at, then[0], now[0], now[0] - then[0])
        assert (r.published_revenue, r.current_revenue, r.revenue_change) == pytest.approx((then[1], now[1], now[1] - then[1]), abs=0.011)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_delivered_trip_falls_into_one_class(spark, folder):
    held = defaultdict(list)
    for t in _raw_rows(tables(folder)):
        held[_key(t)].append(t)
    expected = {}
    for m, carried, rows in _files(tables(folder), "name"):
        first = {}
        for r in rows:
            first.setdefault(_key(r), r)
        # The legacy table has no column for the fee that came in 2025.
        compared = [c for c in carried if c in RAW_COLUMNS and c != "CBD_CONGESTION_FEE"]
        kinds = Counter("missing" if k not in held else "same" if any(all(t[c] == r[c] for c in compared) for t in held[k]) else "other"
                        for k, r in first.items())
        expected[m["file_name"]] = (m["year_month"], len(first), kinds["same"], kinds["other"], kinds["missing"])
    rows = jobs.reconcile_raw_with_files_job(spark, tables(folder)).collect()
    assert {r.file_name: tuple(r)[1:] for r in rows} == expected


def trips(spark, amounts):
    """Made-up trips (minute of pickup, total, vendor), otherwise equal."""
    rows = []
    for k, (minute, total, vendor) in enumerate(amounts):
        pickup = NOON + dt.timedelta(minutes=minute)
        row = {c: None for c in RAW_COLUMNS} | {"VENDORID": vendor, "TPEP_PICKUP_DATETIME": pickup, "PULOCATIONID": 1, "DOLOCATIONID": 2,
               "TPEP_DROPOFF_DATETIME": pickup + dt.timedelta(minutes=9), "PASSENGER_COUNT": 1, "TRIP_DISTANCE": 2.0, "TOTAL_AMOUNT": total,
               "PAYMENT_TYPE": 1, "RATECODEID": 1}
        rows.append((*[row[c] for c in RAW_COLUMNS], NOON + dt.timedelta(days=k)))
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in RAW_SCHEMA if c != "INGESTION_TS") + ", INGESTION_TS timestamp_ntz")


def test_reversals_cancel_one_fare_each(spark):
    raw = trips(spark, [(0, 10.0, 1), (0, 10.0, 1), (0, -10.0, 1), (1, 5.5, None), (1, -5.5, None), (1, -5.5, None), (2, -7.0, 1),
                        (3, 0.0, 1), (3, 8.0, 1), (4, 8.0, 2), (4, -8.01, 2)])
    kept = reversals.trips_with_refunds(raw)
    cancelled = reversals.reversed_trips(kept)
    assert sorted((r.TPEP_PICKUP_DATETIME.minute, r.TOTAL_AMOUNT, r.INGESTION_TS.day) for r in cancelled.collect()) == [(0, 10.0, 1), (1, 5.5, 4)]
    assert [tuple(r) for r in reversals.monthly_net_revenue(kept, cancelled).collect()] == [(dt.date(2024, 5, 1), 6, 41.5, 2, 15.5, 26.0, 3)]
    assert reversals.monthly_net_revenue(kept.limit(0), cancelled.limit(0)).count() == 0


def test_gross_trips_are_the_staged_trips(spark):
    rows = jobs.net_out_reversals_job(spark, tables("odd")).collect()
    staged = [t for t in replay(tables("odd"), null_safe=True, order="arrival")[0]
              if plainly_staged(t) and t["TPEP_PICKUP_DATETIME"] < dt.datetime(2025, 12, 1)]
    assert {r.month_start.strftime("%Y-%m"): r.gross_trips for r in rows if r.gross_trips} == Counter(
        f"{t['TPEP_PICKUP_DATETIME']:%Y-%m}" for t in staged)
