"""The one-pass loaders against a plain file-by-file replay in Python.

The replay loads files one at a time exactly as described: dedupe each file
on the business key (first row wins), overwrite every matched table row's
carried columns, insert the rest.  The Spark jobs fold all files in one pass;
both must give the same table, audit rows and history.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cabflow.operators import merge
from cabflow.operators.dedupe import keep_first
from cabflow.plans import jobs
from cabflow.sources.landing import conform_landing_rows, manifest_columns
from cabflow.sources.raw import BUSINESS_KEY, RAW_COLUMNS, align_to_raw
from tests.conftest import tables

EPOCH = dt.datetime(1970, 1, 1)
AT = dt.datetime(2026, 6, 1)
KEY_IDX = BUSINESS_KEY
OUT_COLS = RAW_COLUMNS + ["INGESTION_TS"]


def _raw_rows(folder):
    out = []
    for r in pq.read_table(f"{folder}/raw_trips.parquet").to_pylist():
        row = {k.upper(): v for k, v in r.items()}
        for c in ("TPEP_PICKUP_DATETIME", "TPEP_DROPOFF_DATETIME"):
            if row[c] is not None:
                row[c] = EPOCH + dt.timedelta(microseconds=row[c])
        row.setdefault("CBD_CONGESTION_FEE", None)
        row["_BIRTH"] = 0
        out.append(row)
    return out


def _files(folder, order):
    manifest = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    rows = defaultdict(list)
    for r in pq.read_table(f"{folder}/trip_files.parquet").to_pylist():
        rows[r["source_file"]].append({k.upper(): v for k, v in r.items()})
    if order == "name":
        manifest.sort(key=lambda m: m["file_name"])
    else:
        manifest.sort(key=lambda m: (m["arrived_at"], m["file_name"]))
    out = []
    for m in manifest:
        fr = sorted(rows[m["file_name"]], key=lambda r: r["FILE_ROW"])
        for r in fr:
            for c, v in list(r.items()):
                if isinstance(v, float) and v != v:
                    r[c] = None
        out.append((m, [c.upper() for c in m["columns"]], fr))
    return out


def _key(r):
    return tuple(r[k] for k in KEY_IDX)


def replay(folder, *, null_safe, order="name", stamp=None, month=None, until=None, without=()):
    """File-by-file load, leaving out the files `without`; returns the table rows and one audit figure set per file."""
    table = _raw_rows(folder)
    index = defaultdict(list)
    for t in table:
        index[_key(t)].append(t)
    audits = []
    for seq, (m, carried, rows) in enumerate(_files(folder, order), 1):
        if m["file_name"] in without:
            continue
        if month is not None and m["year_month"] != month:
            continue
        if until is not None and m["arrived_at"] > until:
            continue
        seen, kept = set(), []
        for r in rows:
            k = _key(r)
            if k not in seen:
                seen.add(k)
                kept.append(r)
        ts = stamp if stamp is not None else m["arrived_at"]
        for r in kept:
            k = _key(r)
            matches = [] if (not null_safe and any(v is None for v in k)) else index.get(k, [])
            if matches:
                for t in matches:
                    for c in carried:
                        if c in t and c not in KEY_IDX:
                            t[c] = r[c]
            else:
                new = {c: (r.get(c) if c in carried or c in KEY_IDX else None) for c in RAW_COLUMNS}
                new["INGESTION_TS"] = ts
                new["_BIRTH"] = seq
                table.append(new)
                if null_safe or not any(v is None for v in k):
                    index[k].append(new)
        groups = defaultdict(int)
        for t in table:
            groups[tuple(t[k] for k in KEY_IDX[:5])] += 1
        dists = [t["TRIP_DISTANCE"] for t in table if t["TRIP_DISTANCE"] is not None]
        audits.append({
            "file_name": m["file_name"], "timestamp": m["arrived_at"], "total_rows": len(table),
            "duplicate_groups": sum(1 for v in groups.values() if v > 1), "buffer_rows": 0,
            "min_distance": min(dists), "max_distance": max(dists), "avg_distance": sum(dists) / len(dists),
        })
    return table, audits


def _as_tuples(rows, cols):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=repr)


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_matches_file_by_file_replay(spark, folder):
    expected, _ = replay(tables(folder), null_safe=False, stamp=AT)
    got = [r.asDict() for r in jobs.ingest_landing_files_job(spark, tables(folder)).collect()]
    assert _as_tuples(got, OUT_COLS) == _as_tuples(expected, OUT_COLS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_null_safe_upsert_matches_replay_and_is_idempotent(spark, folder):
    expected, _ = replay(tables(folder), null_safe=True, stamp=AT, month="2024-03")
    got = [r.asDict() for r in jobs.upsert_trips_null_safe_job(spark, tables(folder)).collect()]
    assert _as_tuples(got, OUT_COLS) == _as_tuples(expected, OUT_COLS)
    plain = jobs.upsert_trips_job(spark, tables(folder)).count()
    assert len(got) <= plain


@pytest.mark.parametrize("folder", FOLDERS)
def test_plain_upsert_matches_replay(spark, folder):
    expected, _ = replay(tables(folder), null_safe=False, stamp=AT, month="2024-03")
    got = [r.asDict() for r in jobs.upsert_trips_job(spark, tables(folder)).collect()]
    assert _as_tuples(got, OUT_COLS) == _as_tuples(expected, OUT_COLS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_history_matches_replay(spark, folder):
    _, audits = replay(tables(folder), null_safe=False, stamp=AT)
    got = [r.asDict() for r in jobs.audit_history_job(spark, tables(folder)).collect()]
    cols = list(audits[0])
    assert _as_tuples(got, cols) == _as_tuples(audits, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_as_of_matches_replay_up_to_that_moment(spark, folder):
    t = dt.datetime(2025, 1, 1)
    expected, _ = replay(tables(folder), null_safe=True, order="arrival", until=t)
    got = [r.asDict() for r in jobs.raw_as_of_job(spark, tables(folder), t).collect()]
    assert _as_tuples(got, OUT_COLS) == _as_tuples(expected, OUT_COLS)


def test_compare_loads_counts_both_moments(spark):
    folder = tables("sf0.001")
    before, after = dt.datetime(2024, 12, 31), dt.datetime(2025, 12, 31)
    b, _ = replay(folder, null_safe=True, order="arrival", until=before)
    a, _ = replay(folder, null_safe=True, order="arrival", until=after)
    row = jobs.compare_loads_job(spark, folder, before, after).first()
    assert (row.rows_before, row.rows_after, row.difference) == (len(b), len(a), len(a) - len(b))


def test_backup_restore_equals_as_of(spark):
    folder = tables("sf0.001")
    t = dt.datetime(2025, 1, 1)
    expected, _ = replay(folder, null_safe=True, order="arrival", until=t)
    got = [r.asDict() for r in jobs.backup_restore_raw_job(spark, folder, t).collect()]
    assert _as_tuples(got, OUT_COLS) == _as_tuples(expected, OUT_COLS)


def test_a_load_shuffles_its_rows_once_and_sorts_none_before(spark):
    base = align_to_raw(jobs.raw_table(spark, tables("sf0.001")))
    rows, manifest = jobs._landing(spark, tables("sf0.001"))
    plan = merge.load_plan(manifest_columns(manifest), ["FILE_NAME"])
    folded = merge.with_second(merge.fold_upsert(base, merge.with_plan(conform_landing_rows(rows), plan), plan=plan))
    shown = folded._jdf.queryExecution().executedPlan().toString()
    assert shown.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in shown
    assert "WindowGroupLimit" not in shown
    first = keep_first(conform_landing_rows(rows), BUSINESS_KEY, ["SOURCE_FILE"], "FILE_ROW")
    assert "WindowGroupLimit" not in first._jdf.queryExecution().executedPlan().toString()


# --- history -------------------------------------------------------------------

WINDOW = (dt.datetime(2024, 1, 1), dt.datetime(2025, 12, 1))


def _minutes(p, d):
    return (d.date() - p.date()).days * 1440 + (d.hour - p.hour) * 60 + (d.minute - p.minute)


def _staged(t):
    p, d = t["TPEP_PICKUP_DATETIME"], t["TPEP_DROPOFF_DATETIME"]
    ok = (t["TOTAL_AMOUNT"] is not None and t["TOTAL_AMOUNT"] >= 0
          and t["TRIP_DISTANCE"] is not None and 0.1 <= t["TRIP_DISTANCE"] <= 100
          and p is not None and d is not None and d > p and 1 <= _minutes(p, d) <= 1440
          and WINDOW[0] <= p < WINDOW[1]
          and t["PULOCATIONID"] is not None and t["DOLOCATIONID"] is not None
          and t["PASSENGER_COUNT"] is not None and 1 <= t["PASSENGER_COUNT"] <= 6)
    return ok


STAGED_VALUES = ["RATECODEID", "PAYMENT_TYPE", "FARE_AMOUNT", "EXTRA", "MTA_TAX", "TIP_AMOUNT",
                 "TOLLS_AMOUNT", "IMPROVEMENT_SURCHARGE", "CONGESTION_SURCHARGE", "AIRPORT_FEE"]


def history_replay(folder):
    """One snapshot run after each file (arrival order, NULL-safe loads)."""
    table = _raw_rows(folder)
    index = defaultdict(list)
    for t in table:
        index[_key(t)].append(t)
    open_, versions = {}, []
    for m, carried, rows in _files(folder, "arrival"):
        seen = set()
        for r in rows:
            k = _key(r)
            if k in seen:
                continue
            seen.add(k)
            if index.get(k):
                for t in index[k]:
                    for c in carried:
                        if c in t and c not in KEY_IDX:
                            t[c] = r[c]
            else:
                new = {c: (r.get(c) if c in carried or c in KEY_IDX else None) for c in RAW_COLUMNS}
                table.append(new)
                index[k].append(new)
        at = m["arrived_at"]
        for k, copies in index.items():
            staged = [c for c in copies if _staged(c)]
            if not staged:
                continue
            values = {tuple(c[v] for v in STAGED_VALUES) for c in staged}
            if len(values) != 1:
                continue
            vals = dict(zip(STAGED_VALUES, next(iter(values))))
            check = (vals["FARE_AMOUNT"], vals["TIP_AMOUNT"])
            cur = open_.get(k)
            if cur is None or cur["check"] != check:
                if cur is not None:
                    cur["valid_to"] = at
                v = {"key": k, "check": check, "valid_from": at, "valid_to": None}
                versions.append(v)
                open_[k] = v
    return versions


def test_snapshot_replay_matches_run_by_run_history(spark):
    folder = tables("sf0.001")
    expected = sorted(
        (tuple(v["key"]), v["check"], v["valid_from"], v["valid_to"]) for v in history_replay(folder))
    got_rows = jobs.snapshot_trips_job(spark, folder).collect()
    got = sorted(
        ((r.pickup_datetime, r.dropoff_datetime, r.vendor_id, r.pu_location_id, r.do_location_id,
          r.passenger_count, r.total_amount, r.trip_distance), (r.fare_amount, r.tip_amount),
         r.valid_from, r.valid_to) for r in got_rows)
    assert got == expected
