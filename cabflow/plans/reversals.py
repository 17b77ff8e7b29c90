"""Fares that a reversal cancelled.

A cancelled trip stays in the raw table: the meter sends a second row with
the same times, zones, vendor, passengers and distance and the total
negated.  Staging drops the negative row but keeps the fare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.columns import r2
from cabflow.plans import staging
from cabflow.sources.raw import BUSINESS_KEY, PICKUP

SAME_TRIP = [k for k in BUSINESS_KEY if k != "TOTAL_AMOUNT"]


def trips_with_refunds(raw: DataFrame, window_start: dt.date = staging.WINDOW_START, window_end: dt.date = staging.WINDOW_END) -> DataFrame:
    """Raw rows that pass the staging rules, negative totals included."""
    keep = F.col("TOTAL_AMOUNT").isNotNull()
    for name, rule in staging.staging_rules(window_start, window_end):
        keep = keep if name == "total_nonnegative" else keep & rule
    return raw.where(keep)


def reversed_trips(trips: DataFrame) -> DataFrame:
    """The positive rows that a negative row of the same trip and amount cancels, each paired with one.

    Of equal trips the earliest loaded are cancelled first.  NULL parts of a
    trip are equal.
    """
    same = [F.col(k) for k in SAME_TRIP] + [F.abs("TOTAL_AMOUNT")]
    positive = F.col("TOTAL_AMOUNT") > 0
    ranked = trips.withColumn("_refunds", F.count_if(F.col("TOTAL_AMOUNT") < 0).over(Window.partitionBy(*same)))
    ranked = ranked.withColumn("_rank", F.row_number().over(Window.partitionBy(*same, positive).orderBy("INGESTION_TS")))
    return ranked.where(positive & (F.col("_rank") <= F.col("_refunds"))).drop("_refunds", "_rank")


def monthly_net_revenue(trips: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Per pickup month trips and revenue before and after taking out the ``cancelled`` trips, and refunds that cancel none."""
    month = F.trunc(F.to_date(PICKUP), "month").alias("month_start")
    fare, refund = F.col("TOTAL_AMOUNT") >= 0, F.col("TOTAL_AMOUNT") < 0
    gross = trips.groupBy(month).agg(F.count_if(fare).alias("gross_trips"), F.sum(F.when(fare, F.col("TOTAL_AMOUNT"))).alias("gross"),
                                     F.count_if(refund).alias("refunds"))
    taken = cancelled.groupBy(month).agg(F.count(F.lit(1)).alias("reversed_trips"), F.sum("TOTAL_AMOUNT").alias("taken"))
    both = gross.join(taken, "month_start", "left").na.fill(0, ["gross", "reversed_trips", "taken"])
    return both.select("month_start", "gross_trips", r2("gross").alias("gross_revenue"), "reversed_trips", r2("taken").alias("reversed_revenue"),
                       r2(F.col("gross") - F.col("taken")).alias("net_revenue"), (F.col("refunds") - F.col("reversed_trips")).alias("unmatched_refunds"))
