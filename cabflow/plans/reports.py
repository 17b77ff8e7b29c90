"""Dashboard reports and profiles over staging, the fact and the raw table.

Each report is an aggregate whose partial step runs inside the scan
tasks.  Ranks and shares are computed over the already aggregated rows
(24 hours, a few hundred zones), never over trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.columns import (
    borough_of,
    day_name3,
    day_of_week0,
        r2,
    year_month_text,
)
from cabflow.sources.raw import AUDIT_KEY, INGESTION_TS, PICKUP


def top_borough_months(fact: DataFrame, dates: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """Pickup borough and month-name pairs ranked by revenue, best ``n``.

    The same month of different years is pooled.  Ties go to the smaller
    borough, then month name.
    """
    d = dates.select(F.col("date_id").alias("date_fk"), "month_name")
    z = zones.select(F.col("location_id").alias("pu_location_fk"), "borough")
    agg = (
        fact.join(d, "date_fk", "inner").join(z, "pu_location_fk", "inner")
        .groupBy("borough", "month_name")
        .agg(r2(F.sum("total_amount")).alias("revenue_total"), F.count(F.lit(1)).alias("trip_count"))
    )
    return agg.orderBy(F.desc("revenue_total"), "borough", "month_name").limit(n)


def trips_by_borough_of_star(star_rows: DataFrame) -> DataFrame:
    """Trips per pickup borough with their share of all trips, from rows of the star view."""
    agg = star_rows.groupBy(F.col("pu_borough").alias("borough")).agg(F.count(F.lit(1)).alias("total_trips"))
    return agg.select(
        "borough",
        "total_trips",
        (F.col("total_trips") / F.sum("total_trips").over(Window.partitionBy())).alias("trip_share"),
    )


def zones_per_borough(zones: DataFrame) -> DataFrame:
    return zones.groupBy("borough").agg(F.count(F.lit(1)).alias("zone_count"))


def temporal_coverage(raw: DataFrame) -> DataFrame:
    """First and last pickup and the number of distinct pickup year-months."""
    return raw.agg(
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        F.count_distinct(year_month_text(PICKUP)).alias("month_count"),
    )


def duplicate_groups(raw: DataFrame, keys: list[str] = AUDIT_KEY) -> DataFrame:
    """Key groups holding more than one row; NULLs group together."""
    return (
        raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def monthly_trend(stg: DataFrame) -> DataFrame:
    return stg.groupBy(F.trunc("trip_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        r2(F.sum("total_amount")).alias("total_revenue"),
    )


def top_pickup_zones(stg: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest pickup zones, ranked without gaps, ties by smaller id."""
    counts = stg.groupBy(F.col("pu_location_id").alias("pickup_zone")).agg(
        F.count(F.lit(1)).alias("total_trips"))
    top = counts.orderBy(F.desc("total_trips"), "pickup_zone").limit(n)
    w = Window.orderBy(F.desc("total_trips"), "pickup_zone")
    return top.withColumn("trip_rank", F.row_number().over(w).cast("int"))


def peak_hours(stg: DataFrame) -> DataFrame:
    """Trips per pickup hour, with the hour's share of all trips and its rank."""
    hours = stg.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("total_trips"))
    everything = Window.partitionBy()
    return hours.select(
        "pickup_hour",
        "total_trips",
        (F.col("total_trips") / F.sum("total_trips").over(everything)).alias("trip_share"),
        F.rank().over(Window.orderBy(F.desc("total_trips"))).cast("int").alias("hour_rank"),
    )


def demand_heatmap(stg: DataFrame) -> DataFrame:
    """Trips per weekday and hour; empty cells are absent."""
    return stg.groupBy(
        day_of_week0("trip_date").alias("day_of_week"),
        F.col("pickup_hour"),
        day_name3("trip_date").alias("day_name"),
    ).agg(F.count(F.lit(1)).alias("total_trips"))


def revenue_by_weekday(stg: DataFrame) -> DataFrame:
    dow = day_of_week0("trip_date")
    return stg.groupBy(
        dow.alias("day_of_week"),
        day_name3("trip_date").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        r2(F.sum("total_amount")).alias("total_revenue"),
        r2(F.avg("total_amount")).alias("avg_revenue"),
    )


def tips_by_payment(fact: DataFrame, payments: DataFrame, bounded: bool = False) -> DataFrame:
    """Mean tip and tip percentage per payment type; unknown codes get a NULL label.

    ``bounded`` says the payment list is a fixed code list, small by
    construction, so it is broadcast without counting it first.
    """
    agg = fact.groupBy("payment_type_fk").agg(
        F.count(F.lit(1)).alias("trip_count"),
        r2(F.avg("tip_amount")).alias("avg_tip_amount"),
        r2(F.avg("tip_pct")).alias("avg_tip_pct"),
    )
    p = payments.select(F.col("payment_type_id").alias("payment_type_fk"), "payment_type_label")
    p = F.broadcast(p) if bounded else p
    return agg.join(p, "payment_type_fk", "left").select(
        "payment_type_fk", "payment_type_label", "trip_count", "avg_tip_amount", "avg_tip_pct")


def zone_revenue(stg: DataFrame) -> DataFrame:
    """Pickup zones ranked by unrounded revenue; equal sums share a rank.

    Amounts are added as decimals, whose sum does not depend on the order.
    """
    agg = stg.groupBy(F.col("pu_location_id").alias("pickup_zone")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum(F.col("total_amount").cast("decimal(20,8)")).alias("revenue"),
    )
    return agg.select(
        "pickup_zone",
        "total_trips",
        r2("revenue").alias("total_revenue"),
        r2(F.col("revenue").cast("double") / F.col("total_trips")).alias("revenue_per_trip"),
        F.rank().over(Window.orderBy(F.desc("revenue"))).cast("int").alias("revenue_rank"),
    )


def speed_by_period(metrics: DataFrame) -> DataFrame:
    """Mean speed per pickup hour and per period of day, from per-trip speeds.

    The period mean is computed from sums and counts of its hours, so it is
    the mean over trips and not a mean of hourly means.
    """
    hours = metrics.groupBy("pickup_hour", "day_period").agg(
        F.count("avg_speed_mph").alias("speed_trips"),
        F.sum("avg_speed_mph").alias("speed_sum"),
    )
    period = Window.partitionBy("day_period")
    return hours.select(
        "pickup_hour",
        "day_period",
        "speed_trips",
        r2(F.try_divide(F.col("speed_sum"), F.col("speed_trips"))).alias("avg_speed_mph"),
        r2(F.try_divide(F.sum("speed_sum").over(period), F.sum("speed_trips").over(period)))
        .alias("period_avg_speed_mph"),
    )


def headline_kpis(stg: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return stg.agg(
        n.alias("total_trips"),
        r2(F.sum("total_amount")).alias("total_revenue"),
        r2(F.try_divide(F.sum("total_amount"), n)).alias("revenue_per_trip"),
        r2(F.avg("trip_distance")).alias("avg_distance"),
        r2(F.avg("tip_amount")).alias("avg_tip_amount"),
    )


def od_borough_flows(star: DataFrame) -> DataFrame:
    return star.groupBy("pu_borough", "do_borough").agg(
        F.count(F.lit(1)).alias("total_trips"),
        r2(F.sum("total_amount")).alias("total_revenue"),
        r2(F.avg("trip_distance")).alias("avg_distance"),
    )


def trips_by_distance_band(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("distance_band").agg(
        F.count(F.lit(1)).alias("total_trips"),
        r2(F.avg("fare_amount")).alias("avg_fare"),
        r2(F.avg("trip_duration_min")).alias("avg_duration_min"),
        r2(F.avg("tip_pct")).alias("avg_tip_pct"),
    )


def defect_profile(raw: DataFrame) -> DataFrame:
    """Shares of raw rows with missing values, negative money and odd distances."""
    data_cols = [c for c in raw.columns if c.upper() != INGESTION_TS]
    any_null = F.lit(False)
    for c in data_cols:
        any_null = any_null | F.col(c).isNull()
    n = F.count(F.lit(1))
    counts = raw.agg(
        n.alias("total_rows"),
        F.count_if(any_null).alias("missing_rows"),
        F.count_if((F.col("FARE_AMOUNT") < 0) | (F.col("TOTAL_AMOUNT") < 0)).alias("negative_amount_rows"),
        F.count_if(F.col("TRIP_DISTANCE") == 0).alias("zero_distance_rows"),
        F.count_if(F.col("TRIP_DISTANCE") > 1000).alias("over_1000_mile_rows"),
    )

    def share(c: str):
        return F.try_divide(F.col(c), F.nullif(F.col("total_rows"), F.lit(0))).cast("double")

    return counts.select(
        "total_rows",
        "missing_rows", share("missing_rows").alias("missing_share"),
        "negative_amount_rows", share("negative_amount_rows").alias("negative_amount_share"),
        "zero_distance_rows", share("zero_distance_rows").alias("zero_distance_share"),
        "over_1000_mile_rows", share("over_1000_mile_rows").alias("over_1000_mile_share"),
    )


def volume_anomalies(stg: DataFrame, z: float = 3.0) -> DataFrame:
    """Zone, date and hour cells whose trip count is unusual for the zone.

    Cells are counted first (a partial aggregate), then each zone's mean and
    sample deviation over its cells are joined back.  A zone's cell count is
    bounded by its dates times 24 hours, whatever its trip volume.
    """
    cells = stg.groupBy(
        F.col("pu_location_id").alias("pickup_zone"), "trip_date", "pickup_hour"
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    return cell_anomalies(cells, z)


def cell_anomalies(cells: DataFrame, z: float = 3.0) -> DataFrame:
    stats = cells.groupBy("pickup_zone").agg(
        F.avg("trip_count").alias("zone_mean"),
        F.stddev_samp("trip_count").alias("zone_stddev"),
    )
    scored = cells.join(stats, "pickup_zone").where(F.col("zone_stddev") > 0).withColumn(
        "z_score", (F.col("trip_count") - F.col("zone_mean")) / F.col("zone_stddev"))
    return scored.where(F.abs("z_score") > z).select(
        "pickup_zone", "trip_date", "pickup_hour", "trip_count", "zone_mean", "zone_stddev", "z_score")


def approx_distance_quantiles(stg: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of distance from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    with a rank error of at most n / accuracy (0.01% by default).
    """
    sketch = stg.agg(F.percentile_approx("trip_distance", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("distance"))
    out = sketch.select(F.explode(pairs).alias("p"))
    return out.select(F.col("p.q").alias("q"), F.col("p.distance").cast("double").alias("distance"))


def approx_distinct_routes_per_day(stg: DataFrame) -> DataFrame:
    """Distinct pickup-to-dropoff pairs per date.

    Counted exactly: a day has at most as many pairs as there are pairs of
    zones, and a sketch could not promise the right number on quiet days.
    """
    route = F.struct("pu_location_id", "do_location_id")
    return stg.groupBy("trip_date").agg(F.count_distinct(route).alias("approx_routes"))


def staging_month_rollup(stg: DataFrame) -> DataFrame:
    """Staging totals per calendar month of the pickup date and pickup borough."""
    return stg.groupBy(F.trunc("trip_date", "month").alias("month_start"), borough_of("pu_location_id").alias("borough")).agg(
        F.count("*").alias("total_trips"), r2(F.sum("total_amount")).alias("total_revenue"),
        r2(F.avg("trip_distance")).alias("avg_distance"), r2(F.avg("tip_pct")).alias("avg_tip_pct"),
        r2(F.avg("trip_duration_min")).alias("avg_duration_min"))


def disagreeing_months(rollup: DataFrame, daily: DataFrame) -> DataFrame:
    """Months whose trips or revenue (beyond rounding) differ between the rollup and a daily mart."""
    month = lambda df, start, name: df.groupBy(start.alias("month_start")).agg(
        F.sum("total_trips").alias(f"{name}_trips"), F.sum("total_revenue").alias(f"{name}_revenue"))
    both = month(rollup, F.col("month_start"), "rollup").join(
        month(daily, F.trunc("trip_date", "month"), "daily"), "month_start", "full")
    close = F.abs(F.col("rollup_revenue") - F.col("daily_revenue")) <= 0.5
    return both.where(~F.coalesce((F.col("rollup_trips") == F.col("daily_trips")) & close, F.lit(False)))


def heavy_pickup_zones(stg: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of all trips, with their counts.

    Counting per zone is a partial aggregate with one row per zone and task,
    so it is as cheap as a sketch here and its counts are exact.
    """
    counts = stg.groupBy(F.col("pu_location_id").alias("pickup_zone")).agg(
        F.count(F.lit(1)).alias("approx_trips"))
    # One row per zone, so the total over all of them is a small window.
    n = F.sum("approx_trips").over(Window.partitionBy())
    return counts.select("pickup_zone", "approx_trips", n.alias("n")).where(
        F.col("approx_trips") >= F.lit(share) * F.col("n")).select("pickup_zone", "approx_trips")
