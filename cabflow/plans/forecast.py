"""Demand forecast per pickup zone and weekly time slot for fleet planning.

A seasonal average: the trips a zone will see in a weekday-hour slot next
week are predicted as the mean of that slot's counts over the last
``weeks`` full weeks of data (weeks without trips in the slot count as 0).
Everything is one partial aggregate over the trips of the last weeks,
filtered at the scan by date; only the last date reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.columns import day_of_week0, day_period


def seasonal_demand_forecast(stg: DataFrame, weeks: int = 4) -> DataFrame:
    last = stg.agg(F.max("trip_date")).first()[0]
    spark = stg.sparkSession
    if last is None:
        return spark.createDataFrame([], "pickup_zone int, day_of_week int, week_starting string, "
                                         "pickup_hour int, day_period string, forecast_trips double")
    # The window of history: the ``weeks`` x 7 days ending at the last date.
    first = F.date_sub(F.lit(last), weeks * 7 - 1)
    recent = stg.where(F.col("trip_date") >= first)
    per_slot = recent.groupBy(
        F.col("pu_location_id").alias("pickup_zone"),
        day_of_week0("trip_date").alias("day_of_week"),
        "pickup_hour",
    ).agg(F.count(F.lit(1)).alias("trips"))
    return per_slot.select(
        "pickup_zone",
        "day_of_week",
        F.date_format(F.next_day(F.lit(last), "Mon"), "yyyy-MM-dd").alias("week_starting"),
        "pickup_hour",
        day_period("pickup_hour").alias("day_period"),
        (F.col("trips") / F.lit(weeks)).cast("double").alias("forecast_trips"),
    )
