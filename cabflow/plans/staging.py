"""Staging: turn raw trips into clean, typed trips.

Each variant is one narrow ``filter`` + ``select`` over the raw table, so
Spark runs it as a single scan stage with no shuffle, and the date window
and the other range rules reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.columns import (
    avg_speed_mph,
    day_of_week0,
    day_period,
    distance_band,
    hour_start,
    day_start,
    minute_boundaries,
    month_start_ts,
    ntz_lit,
    tip_pct,
    tip_share_of_total,
)
from cabflow.sources.raw import DROPOFF, PICKUP, with_wall_clock_times

DEFAULT_AT = dt.datetime(2026, 6, 1)
WINDOW_START = dt.date(2024, 1, 1)
WINDOW_END = dt.date(2025, 11, 30)
WINDOW = (WINDOW_START, WINDOW_END)

STAGING_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "trip_duration_min", "trip_distance",
    "total_amount", "tip_amount", "fare_amount", "tip_pct", "pu_location_id", "do_location_id",
    "passenger_count", "payment_type", "ratecode_id", "mta_tax", "extra", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee", "trip_date", "pickup_hour",
    "pickup_month", "ingestion_ts",
]


def _duration() -> Column:
    return minute_boundaries(PICKUP, DROPOFF)


def staging_rules(window_start: dt.date = WINDOW_START, window_end: dt.date = WINDOW_END) -> list[tuple[str, Column]]:
    """The live staging rules, in order, as (name, predicate) pairs.

    A predicate that is NULL counts as broken.  Bounds are inclusive.
    """
    return [
        ("total_nonnegative", F.col("TOTAL_AMOUNT") >= 0),
        ("distance_range", F.col("TRIP_DISTANCE").between(0.1, 100)),
        ("dropoff_after_pickup", F.col(DROPOFF) > F.col(PICKUP)),
        ("duration_range", _duration().between(1, 1440)),
        # Written on the timestamp itself so the range reaches the scan.
        ("date_window", (F.col(PICKUP) >= ntz_lit(window_start))
         & (F.col(PICKUP) < ntz_lit(window_end + dt.timedelta(days=1)))),
        ("pickup_zone_present", F.col("PULOCATIONID").isNotNull()),
        ("dropoff_zone_present", F.col("DOLOCATIONID").isNotNull()),
        ("passengers_range", F.col("PASSENGER_COUNT").between(1, 6)),
    ]


def _all_true(preds: list[Column]) -> Column:
    """Conjunction for a filter: a NULL predicate drops the row there anyway.

    Plain comparisons (not wrapped in coalesce) reach the Parquet reader as
    pushed filters.
    """
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def staging_columns(at) -> list[Column]:
    """The staging select list over raw-named columns."""
    return _clean_projection(at)


def _clean_projection(at) -> list[Column]:
    return [
        F.col("VENDORID").cast("int").alias("vendor_id"),
        F.col(PICKUP).alias("pickup_datetime"),
        F.col(DROPOFF).alias("dropoff_datetime"),
        _duration().cast("bigint").alias("trip_duration_min"),
        F.col("TRIP_DISTANCE").cast("double").alias("trip_distance"),
        F.col("TOTAL_AMOUNT").cast("double").alias("total_amount"),
        F.col("TIP_AMOUNT").cast("double").alias("tip_amount"),
        F.col("FARE_AMOUNT").cast("double").alias("fare_amount"),
        tip_pct("TIP_AMOUNT", "FARE_AMOUNT").alias("tip_pct"),
        F.col("PULOCATIONID").cast("int").alias("pu_location_id"),
        F.col("DOLOCATIONID").cast("int").alias("do_location_id"),
        F.col("PASSENGER_COUNT").cast("int").alias("passenger_count"),
        # Integer first: a double 1.0 would otherwise become the text '1.0'.
        F.col("PAYMENT_TYPE").cast("bigint").cast("string").alias("payment_type"),
        F.col("RATECODEID").cast("int").alias("ratecode_id"),
        F.col("MTA_TAX").cast("double").alias("mta_tax"),
        F.col("EXTRA").cast("double").alias("extra"),
        F.col("TOLLS_AMOUNT").cast("double").alias("tolls_amount"),
        F.col("IMPROVEMENT_SURCHARGE").cast("double").alias("improvement_surcharge"),
        F.col("CONGESTION_SURCHARGE").cast("double").alias("congestion_surcharge"),
        F.col("AIRPORT_FEE").cast("double").alias("airport_fee"),
        F.to_date(F.col(PICKUP)).alias("trip_date"),
        F.hour(F.col(PICKUP)).cast("int").alias("pickup_hour"),
        F.month(F.col(PICKUP)).cast("int").alias("pickup_month"),
        ntz_lit(at).alias("ingestion_ts"),
    ]


def _with_missing(df: DataFrame, names: list[str]) -> DataFrame:
    have = {c.upper() for c in df.columns}
    out = df
    for n in names:
        if n not in have:
            out = out.withColumn(n, F.lit(None).cast("double"))
    return out


def clean_trips(raw: DataFrame, at=DEFAULT_AT, window_start: dt.date = WINDOW_START,
                window_end: dt.date = WINDOW_END) -> DataFrame:
    """The staging table: valid trips in the window, typed and renamed.

    No deduplication: repeated raw rows stay repeated.  ``ingestion_ts`` is
    the build time passed in as ``at``.
    """
    raw = _with_missing(with_wall_clock_times(raw), ["AIRPORT_FEE", "CONGESTION_SURCHARGE"])
    keep = _all_true([p for _, p in staging_rules(window_start, window_end)])
    return raw.filter(keep).select(*_clean_projection(at))


def quarantine_invalid_trips(raw: DataFrame, window_start: dt.date = WINDOW_START,
                             window_end: dt.date = WINDOW_END) -> DataFrame:
    """Raw rows that staging rejects, with the names of every broken rule.

    Together with :func:`clean_trips` this accounts for every raw row once.
    """
    raw = with_wall_clock_times(raw)
    rules = staging_rules(window_start, window_end)
    failed = F.filter(
        F.array(*[F.when(~F.coalesce(p, F.lit(False)), F.lit(name)) for name, p in rules]),
        lambda x: x.isNotNull(),
    )
    return raw.withColumn("failed_rules", failed).filter(F.size("failed_rules") > 0)


# The sixteen raw columns the draft staging keeps, in order.
STRICT_RAW_COLUMNS = [
    "VENDORID", PICKUP, DROPOFF, "PULOCATIONID", "DOLOCATIONID", "PASSENGER_COUNT",
    "TRIP_DISTANCE", "FARE_AMOUNT", "EXTRA", "MTA_TAX", "TIP_AMOUNT", "TOLLS_AMOUNT",
    "IMPROVEMENT_SURCHARGE", "TOTAL_AMOUNT", "CONGESTION_SURCHARGE", "AIRPORT_FEE",
]


def clean_trips_strict(raw: DataFrame) -> DataFrame:
    """Draft staging: also requires a non-negative fare; no date window.

    Adds duration, average speed, tip share of the total and the pickup
    truncated to hour, day and month (as timestamps).
    """
    raw = _with_missing(with_wall_clock_times(raw), ["AIRPORT_FEE", "CONGESTION_SURCHARGE"])
    keep = _all_true([
        F.col(DROPOFF) > F.col(PICKUP),
        F.col("TRIP_DISTANCE").between(0.1, 100),
        F.col("FARE_AMOUNT") >= 0,
        F.col("TOTAL_AMOUNT") >= 0,
        F.col("PULOCATIONID").isNotNull(),
        F.col("DOLOCATIONID").isNotNull(),
        F.col("PASSENGER_COUNT").between(1, 6),
    ])
    duration = _duration().cast("bigint")
    return raw.filter(keep).select(
        *[F.col(c).alias(c.lower()) for c in STRICT_RAW_COLUMNS],
        duration.alias("trip_duration_min"),
        avg_speed_mph("TRIP_DISTANCE", duration).alias("avg_speed_mph"),
        tip_share_of_total("TIP_AMOUNT", "TOTAL_AMOUNT").alias("tip_percent"),
        hour_start(PICKUP).alias("pickup_hour"),
        day_start(PICKUP).alias("pickup_day"),
        month_start_ts(PICKUP).alias("pickup_month"),
    )


def clean_trips_basic(raw: DataFrame) -> DataFrame:
    """Staging as documented: raw names kept, fewer rules, duration may be 0."""
    raw = _with_missing(with_wall_clock_times(raw), ["AIRPORT_FEE", "CONGESTION_SURCHARGE"])
    keep = _all_true([
        F.col("TOTAL_AMOUNT") >= 0,
        F.col("TRIP_DISTANCE").between(0.1, 100),
        F.col(DROPOFF) > F.col(PICKUP),
        F.col("PULOCATIONID").isNotNull(),
        F.col("DOLOCATIONID").isNotNull(),
    ])
    return raw.filter(keep).select(
        "VENDORID", PICKUP, DROPOFF,
        _duration().cast("bigint").alias("TRIP_DURATION_MIN"),
        "TRIP_DISTANCE", "TOTAL_AMOUNT", "TIP_AMOUNT", "FARE_AMOUNT",
        tip_pct("TIP_AMOUNT", "FARE_AMOUNT").alias("TIP_PCT"),
        "PULOCATIONID", "DOLOCATIONID", "PASSENGER_COUNT", "PAYMENT_TYPE", "RATECODEID",
        "MTA_TAX", "EXTRA", "TOLLS_AMOUNT", "IMPROVEMENT_SURCHARGE", "CONGESTION_SURCHARGE",
        "AIRPORT_FEE",
        F.to_date(F.col(PICKUP)).alias("TRIP_DATE"),
        F.hour(F.col(PICKUP)).cast("int").alias("PICKUP_HOUR"),
        F.month(F.col(PICKUP)).cast("int").alias("PICKUP_MONTH"),
    )


def trip_metrics(stg: DataFrame) -> DataFrame:
    """Staging plus speed, distance band, period of day and day type."""
    return stg.select(
        "*",
        avg_speed_mph("trip_distance", "trip_duration_min").alias("avg_speed_mph"),
        distance_band("trip_distance").alias("distance_band"),
        day_period("pickup_hour").alias("day_period"),
        F.when(day_of_week0("trip_date").isin(0, 6), "weekend").otherwise("weekday").alias("day_type"),
    )
