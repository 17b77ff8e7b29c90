"""The raw trips table: its columns, keys and how to read it.

The raw table holds one row per loaded trip version with upper-case names.
Older tables stored pickup and dropoff as integer microseconds; reading
through :func:`with_wall_clock_times` turns those into ``timestamp_ntz`` and
leaves real timestamps alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.columns import as_wall_clock, year_month_text

PICKUP = "TPEP_PICKUP_DATETIME"
DROPOFF = "TPEP_DROPOFF_DATETIME"
INGESTION_TS = "INGESTION_TS"
PICKUP_MONTH_PARTITION = "PICKUP_YM"
# Files of a loaded table also tell which load brought a row, and whether it made its audit key a duplicate group.
BIRTH = "_BIRTH"
SECOND = "_SECOND"

# Column order and types of the raw table, times as wall-clock timestamps.
RAW_SCHEMA = [
    ("VENDORID", "bigint"),
    (PICKUP, "timestamp_ntz"),
    (DROPOFF, "timestamp_ntz"),
    ("PASSENGER_COUNT", "bigint"),
    ("TRIP_DISTANCE", "double"),
    ("RATECODEID", "bigint"),
    ("STORE_AND_FWD_FLAG", "string"),
    ("PULOCATIONID", "bigint"),
    ("DOLOCATIONID", "bigint"),
    ("PAYMENT_TYPE", "bigint"),
    ("FARE_AMOUNT", "double"),
    ("EXTRA", "double"),
    ("MTA_TAX", "double"),
    ("TIP_AMOUNT", "double"),
    ("TOLLS_AMOUNT", "double"),
    ("IMPROVEMENT_SURCHARGE", "double"),
    ("TOTAL_AMOUNT", "double"),
    ("CONGESTION_SURCHARGE", "double"),
    ("AIRPORT_FEE", "double"),
    ("CBD_CONGESTION_FEE", "double"),
]
RAW_COLUMNS = [c for c, _ in RAW_SCHEMA]
RAW_TYPES = dict(RAW_SCHEMA)

# The business key identifies one trip version: a reversal or a corrected
# total gives a different key.  Any part may be NULL.
BUSINESS_KEY = [
    PICKUP,
    DROPOFF,
    "VENDORID",
    "PULOCATIONID",
    "DOLOCATIONID",
    "PASSENGER_COUNT",
    "TOTAL_AMOUNT",
    "TRIP_DISTANCE",
]
# The audit key is the first five parts; a fare and its reversal share it.
AUDIT_KEY = BUSINESS_KEY[:5]


def with_wall_clock_times(df: DataFrame) -> DataFrame:
    """Pickup and dropoff as ``timestamp_ntz``, whatever they were stored as."""
    types = dict(df.dtypes)
    out = df
    for c in (PICKUP, DROPOFF):
        if c in types and types[c] != "timestamp_ntz":
            out = out.withColumn(c, as_wall_clock(c, types[c]))
    return out


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw table (a Parquet folder or file) with wall-clock times."""
    df = spark.read.parquet(path)
    df = df.toDF(*[c.upper() for c in df.columns])
    return with_wall_clock_times(df.drop(PICKUP_MONTH_PARTITION, BIRTH, SECOND))


def align_to_raw(df: DataFrame, with_ingestion: bool = True, extra: list[str] | None = None) -> DataFrame:
    """Project onto the raw column list; columns the frame lacks become NULL."""
    have = {c.upper(): c for c in df.columns}
    cols = []
    for name, typ in RAW_SCHEMA + ([(INGESTION_TS, "timestamp_ntz")] if with_ingestion else []):
        if name in have:
            cols.append(F.col(have[name]).cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    for e in extra or []:
        if e.upper() not in {n for n, _ in RAW_SCHEMA} | {INGESTION_TS}:
            cols.append(F.col(have.get(e.upper(), e)))
    return df.select(*cols)


def pickup_month_partition(df: DataFrame) -> DataFrame:
    """Add the pickup year-month used to partition the raw table."""
    return df.withColumn(PICKUP_MONTH_PARTITION, year_month_text(PICKUP))


def by_month_for_write(df: DataFrame, month_col: str = PICKUP_MONTH_PARTITION) -> DataFrame:
    """Lay rows out for a write partitioned by month.

    The rebalance hint shuffles on the month and lets adaptive execution
    split a large month into several evenly sized tasks (and merge small
    ones), so each month gets a few right-sized files rather than one small
    file per upstream task, and no month ends up in a single huge task.
    """
    return df.hint("rebalance", month_col)
