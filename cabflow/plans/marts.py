"""The three aggregate marts and the hour-of-day profile.

Every mart is one ``groupBy().agg()`` over staging.  Spark runs it as a
partial aggregate in each scan task followed by a final aggregate after the
shuffle, so a hot key (one pickup zone holds about a tenth of all trips)
sends one partial row per task, not its trips, across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.columns import r2


def daily_summary(stg: DataFrame) -> DataFrame:
    return stg.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        r2(F.avg("trip_distance")).alias("avg_distance"),
        r2(F.sum("total_amount")).alias("total_revenue"),
        r2(F.avg("tip_pct")).alias("avg_tip_pct"),
        r2(F.avg("trip_duration_min")).alias("avg_duration_min"),
    )


def zone_analysis(stg: DataFrame) -> DataFrame:
    return stg.groupBy(F.col("pu_location_id").alias("pickup_zone")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        r2(F.avg("total_amount")).alias("avg_revenue"),
        r2(F.avg("trip_distance")).alias("avg_distance"),
        r2(F.avg("trip_duration_min")).alias("avg_duration"),
        r2(F.avg("tip_pct")).alias("avg_tip_pct"),
    )


def hourly_patterns(stg: DataFrame) -> DataFrame:
    return stg.groupBy("pickup_hour", "trip_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        r2(F.sum("total_amount")).alias("total_revenue"),
        r2(F.avg("trip_distance")).alias("avg_distance"),
        r2(F.avg("trip_duration_min")).alias("avg_duration_min"),
        r2(F.avg("tip_pct")).alias("avg_tip_pct"),
    )


def hour_of_day_profile(stg: DataFrame) -> DataFrame:
    """Per pickup hour over all dates, from the trips themselves.

    It cannot be rolled up from :func:`hourly_patterns`, whose means are
    already rounded.
    """
    return stg.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("total_trips"),
        r2(F.sum("total_amount")).alias("total_revenue"),
        r2(F.avg("trip_distance")).alias("avg_distance"),
        r2(F.avg("trip_duration_min")).alias("avg_duration_min"),
        r2(F.avg("tip_pct")).alias("avg_tip_pct"),
    )
