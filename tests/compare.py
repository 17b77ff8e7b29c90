"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

VIEWS = ("raw_trips", "trip_files", "landing_files")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{folder}/{v}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def same_rows(spark_cols, spark_rows, ref_cols, ref_rows, rel=1e-9, abs_=1e-6) -> str | None:
    """None when both row multisets match, else a short description of the first difference."""
    lc = [c.lower() for c in spark_cols]
    rc = [c.lower() for c in ref_cols]
    if lc != rc:
        return f"columns differ: {spark_cols} vs {ref_cols}"
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in ref_rows], key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(lc, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{c}: {x} vs {y} in {ra} / {rb}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    return f"{c}: {x} vs {y} in {ra} / {rb}"
            elif x != y:
                return f"{c}: {x!r} vs {y!r} in {ra} / {rb}"
    return None
