"""Star schema over staging: four dimensions, the trip fact and its view.

Dimensions are small by construction: dates and zones observed in staging
(a few hundred rows per year of data) and two fixed code lists.  Lookups
against them use broadcast hash joins so the fact never shuffles; the size
of what is broadcast is bounded by the number of calendar days and zone ids,
not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.columns import (
    borough_of,
    day_name3,
    day_of_week0,
    is_weekend,
    month_name3,
    zone_name,
)

# Payment type codes and their labels.
PAYMENT_TYPES = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
]

# Rate codes and their descriptions.
RATE_CODES = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
    (99, "Unknown"),
]

FACT_COLUMNS = [
    "date_fk", "pu_location_fk", "do_location_fk", "payment_type_fk", "ratecode_fk",
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "trip_duration_min", "fare_amount", "tip_amount", "tip_pct", "total_amount", "mta_tax",
    "extra", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee",
]


def dim_date(stg: DataFrame) -> DataFrame:
    """One row per trip date present in staging, with calendar attributes."""
    d = F.col("date_id")
    return (
        stg.select(F.col("trip_date").alias("date_id"))
        .where(F.col("date_id").isNotNull())
        .distinct()
        .select(
            "date_id",
            F.year(d).cast("int").alias("year"),
            F.month(d).cast("int").alias("month"),
            F.dayofmonth(d).cast("int").alias("day"),
            day_of_week0(d).alias("day_of_week"),
            day_name3(d).alias("day_name"),
            month_name3(d).alias("month_name"),
            F.weekofyear(d).cast("int").alias("week_of_year"),
            F.quarter(d).cast("int").alias("quarter"),
            is_weekend(d).alias("is_weekend"),
        )
    )


def dim_location(stg: DataFrame) -> DataFrame:
    """Every zone used for pickup or dropoff, named and placed in a borough.

    One scan: both zone columns are exploded into one, then made distinct
    (a partial aggregate, so each task ships at most one row per zone).
    """
    zones = stg.select(F.explode(F.array("pu_location_id", "do_location_id")).alias("location_id"))
    return (
        zones.where(F.col("location_id").isNotNull())
        .distinct()
        .select(
            F.col("location_id").cast("int").alias("location_id"),
            zone_name("location_id").alias("zone_name"),
            borough_of("location_id").alias("borough"),
        )
    )


def dim_payment_type(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PAYMENT_TYPES, "payment_type_id int, payment_type_label string")


def dim_rate_code(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RATE_CODES, "ratecode_id int, rate_description string")


def payment_label(code) -> Column:
    """Payment type label of a code from the fixed list, NULL for other codes."""
    c = F.col(code) if isinstance(code, str) else code
    out = None
    for k, label in PAYMENT_TYPES:
        out = F.when(c == k, label) if out is None else out.when(c == k, label)
    return out


def rate_description(code) -> Column:
    """Rate code description from the fixed list, NULL for other codes."""
    c = F.col(code) if isinstance(code, str) else code
    out = None
    for k, label in RATE_CODES:
        out = F.when(c == k, label) if out is None else out.when(c == k, label)
    return out


def fact_trips(stg: DataFrame) -> DataFrame:
    """The trip fact: a projection of staging with five foreign keys."""
    return stg.select(
        F.col("trip_date").alias("date_fk"),
        F.col("pu_location_id").alias("pu_location_fk"),
        F.col("do_location_id").alias("do_location_fk"),
        F.col("payment_type").cast("int").alias("payment_type_fk"),
        F.col("ratecode_id").alias("ratecode_fk"),
        "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
        "trip_duration_min", "fare_amount", "tip_amount", "tip_pct", "total_amount", "mta_tax",
        "extra", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee",
    )


def star_view(fact: DataFrame, dates: DataFrame, zones: DataFrame, payments: DataFrame,
              rates: DataFrame) -> DataFrame:
    """Every fact row with the labels of its five foreign keys.

    Left joins keep trips whose code has no dimension row.  Dimensions whose
    size checks out are broadcast, so the fact is read once and never
    shuffled; an oversized one falls back to a shuffle join.
    """
    d = dates.select(F.col("date_id").alias("date_fk"), "day_name", "is_weekend")
    zones = zones
    pu = zones.select(F.col("location_id").alias("pu_location_fk"),
                      F.col("zone_name").alias("pu_zone_name"),
                      F.col("borough").alias("pu_borough"))
    do = zones.select(F.col("location_id").alias("do_location_fk"),
                      F.col("zone_name").alias("do_zone_name"),
                      F.col("borough").alias("do_borough"))
    p = payments.select(F.col("payment_type_id").alias("payment_type_fk"), "payment_type_label")
    r = rates.select(F.col("ratecode_id").alias("ratecode_fk"), "rate_description")
    out = (
        fact.join(d, "date_fk", "left")
        .join(pu, "pu_location_fk", "left")
        .join(do, "do_location_fk", "left")
        .join(p, "payment_type_fk", "left")
        .join(r, "ratecode_fk", "left")
    )
    return out.select(*FACT_COLUMNS, "day_name", "is_weekend", "pu_zone_name", "pu_borough",
                      "do_zone_name", "do_borough", "payment_type_label", "rate_description")


def star_view_of_staging(stg: DataFrame) -> DataFrame:
    """:func:`star_view` when the fact and all dimensions come from one staging frame.

    Then every date and zone of the fact has its dimension row, and the
    labels are functions of the key (weekday name, weekend flag, 'Zone <id>',
    borough by id range, the two fixed code lists), so they are computed in
    the same projection as the fact: no join, no shuffle, one scan.
    """
    fact = fact_trips(stg)
    return fact.select(
        *FACT_COLUMNS,
        day_name3("date_fk").alias("day_name"),
        is_weekend("date_fk").alias("is_weekend"),
        zone_name("pu_location_fk").alias("pu_zone_name"),
        borough_of("pu_location_fk").alias("pu_borough"),
        zone_name("do_location_fk").alias("do_zone_name"),
        borough_of("do_location_fk").alias("do_borough"),
        payment_label("payment_type_fk").alias("payment_type_label"),
        rate_description("ratecode_fk").alias("rate_description"),
    )
