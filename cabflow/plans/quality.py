"""The configured quality suite for the warehouse models.

Table names are the model names.  Severity is 'error' unless noted; an
error-level failure stops the downstream steps of a refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.columns import BOROUGHS, ntz_lit
from cabflow.operators import checks as C

ROW_CEILING = 80_000_000

NOT_NULL = {
    "clean_trips": ["trip_distance", "passenger_count", "total_amount", "pu_location_id", "do_location_id",
                    "trip_date", "pickup_datetime", "dropoff_datetime", "trip_duration_min", "pickup_hour"],
    "daily_summary": ["trip_date"],
    "zone_analysis": ["pickup_zone"],
    "hourly_patterns": ["trip_date", "pickup_hour"],
    "dim_date": ["date_id", "year", "month", "is_weekend"],
    "dim_location": ["location_id", "borough"],
    "dim_payment_type": ["payment_type_id", "payment_type_label"],
    "dim_rate_code": ["ratecode_id", "rate_description"],
    "fact_trips": ["date_fk", "pu_location_fk", "do_location_fk", "payment_type_fk", "ratecode_fk",
                   "total_amount", "trip_distance"],
}

UNIQUE = {
    "dim_date": ["date_id"],
    "dim_location": ["location_id"],
    "dim_payment_type": ["payment_type_id"],
    "dim_rate_code": ["ratecode_id"],
}

COMPOUND_UNIQUE = {"hourly_patterns": [["trip_date", "pickup_hour"]]}

RANGES = {
    "clean_trips": [("trip_distance", 0, 100), ("passenger_count", 1, 6), ("total_amount", 0, None),
                    ("trip_duration_min", 0, 1440)],
    "daily_summary": [("total_revenue", 0, None)],
    "hourly_patterns": [("avg_distance", 0, 100)],
    "dim_date": [("month", 1, 12)],
    "fact_trips": [("total_amount", 0, None), ("trip_distance", 0.1, 100)],
}

TIME_RANGES = {
    "clean_trips": [
        ("trip_date", dt.date(2024, 1, 1), dt.date(2026, 12, 31)),
        ("pickup_datetime", dt.datetime(2024, 1, 1), dt.datetime(2026, 12, 31)),
        ("dropoff_datetime", dt.datetime(2024, 1, 1), dt.datetime(2027, 1, 1)),
    ]
}

HOURS = list(range(24))
IN_SETS = {
    "clean_trips": [("payment_type", [1, 2, 3, 4, 5]), ("ratecode_id", [1, 2, 3, 4, 5, 6, 99]),
                    ("pickup_hour", HOURS)],
    "hourly_patterns": [("pickup_hour", HOURS)],
    "dim_location": [("borough", BOROUGHS)],
}

PAIR_GREATER = {"clean_trips": [("dropoff_datetime", "pickup_datetime")]}

ROW_COUNTS = {"clean_trips": "warn", "fact_trips": "error"}

QUANTILES = {"clean_trips": [("trip_distance", 0.99, 0, 100)]}

RATIOS = {"clean_trips": [("ratecode_id", "ratecode_id = 99", 0.02)]}

CHECKED_TABLES = ["clean_trips", "daily_summary", "zone_analysis", "hourly_patterns", "dim_date",
                  "dim_location", "dim_payment_type", "dim_rate_code", "fact_trips"]


def not_null_checks() -> dict[str, list[C.Check]]:
    return {t: [C.not_null(c) for c in cols] for t, cols in NOT_NULL.items()}


def unique_checks() -> dict[str, list[C.Check]]:
    return {t: [C.unique(c) for c in cols] for t, cols in UNIQUE.items()}


def compound_unique_checks() -> dict[str, list[C.Check]]:
    return {t: [C.compound_unique(cs) for cs in combos] for t, combos in COMPOUND_UNIQUE.items()}


def range_checks() -> dict[str, list[C.Check]]:
    return {t: [C.in_range(c, lo, hi) for c, lo, hi in spec] for t, spec in RANGES.items()}


def time_range_checks() -> dict[str, list[C.Check]]:
    return {t: [C.time_range(c, lo, hi) for c, lo, hi in spec] for t, spec in TIME_RANGES.items()}


def in_set_checks() -> dict[str, list[C.Check]]:
    return {t: [C.in_set(c, vals) for c, vals in spec] for t, spec in IN_SETS.items()}


def pair_greater_checks() -> dict[str, list[C.Check]]:
    return {t: [C.pair_greater(a, b) for a, b in spec] for t, spec in PAIR_GREATER.items()}


def row_count_checks() -> dict[str, list[C.Check]]:
    return {t: [C.row_count(1, ROW_CEILING, sev)] for t, sev in ROW_COUNTS.items()}


def quantile_checks() -> dict[str, list[C.Check]]:
    return {t: [C.quantile(c, q, lo, hi) for c, q, lo, hi in spec] for t, spec in QUANTILES.items()}


def ratio_checks() -> dict[str, list[C.Check]]:
    return {t: [C.ratio(c, pred, limit, "warn") for c, pred, limit in spec] for t, spec in RATIOS.items()}


def full_suite() -> dict[str, list[C.Check]]:
    """All configured checks, grouped per table so each table is read once."""
    merged: dict[str, list[C.Check]] = {t: [] for t in CHECKED_TABLES}
    for part in (not_null_checks(), unique_checks(), compound_unique_checks(), range_checks(),
                 time_range_checks(), in_set_checks(), pair_greater_checks(), row_count_checks(),
                 quantile_checks(), ratio_checks()):
        for t, cs in part.items():
            merged[t].extend(cs)
    return merged


def draft_suite() -> list[C.Check]:
    """Checks of the draft staging schema, positive totals included."""
    return [
        C.not_null("tpep_pickup_datetime"),
        C.not_null("tpep_dropoff_datetime"),
        C.time_range("tpep_dropoff_datetime", dt.datetime(2020, 1, 1), dt.datetime(2025, 12, 31)),
        C.not_null("total_amount"),
        C.positive("total_amount"),
        C.in_range("trip_distance", 0.1, 100),
    ]


def tip_plausibility(stg: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Staging trips whose tip percentage lies outside [lo, hi]; NULL never fails."""
    t = F.col("tip_pct")
    return stg.where(t.isNotNull() & ((t < lo) | (t > hi)))


def freshness(raw: DataFrame, as_of, warn_days: float = 35, error_days: float = 60,
              column: str = "INGESTION_TS") -> DataFrame:
    """Age in days of the newest load; pass, warn after ``warn_days``, error after ``error_days``."""
    newest = F.max(F.col(column))
    age = F.timestamp_diff("MICROSECOND", newest.cast("timestamp_ntz"), ntz_lit(as_of)) / 86_400e6
    one = raw.agg(newest.alias("newest_load"), age.cast("double").alias("age_days"))
    status = (
        F.when(F.col("newest_load").isNull(), "error")
        .when(F.col("age_days") <= warn_days, "pass")
        .when(F.col("age_days") <= error_days, "warn")
        .otherwise("error")
    )
    return one.select("newest_load", "age_days", status.alias("status"))


def reference_violations(fact: DataFrame, zones: DataFrame, payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Fact foreign-key values with no dimension row, with the trips carrying them.

    The fact is first reduced to its distinct key values with counts, so the
    anti joins run over a few hundred rows, not over trips.
    """
    specs = [
        ("pu_location_fk", zones.select(F.col("location_id").alias("value"))),
        ("do_location_fk", zones.select(F.col("location_id").alias("value"))),
        ("payment_type_fk", payments.select(F.col("payment_type_id").alias("value"))),
        ("ratecode_fk", rates.select(F.col("ratecode_id").alias("value"))),
    ]
    out = None
    for col, dim in specs:
        counts = fact.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("int").alias("value")).agg(
            F.count(F.lit(1)).alias("trip_count"))
        missing = counts.join(dim, "value", "left_anti").select(
            F.lit(col).alias("column_name"), "value", "trip_count")
        out = missing if out is None else out.unionByName(missing)
    return out
