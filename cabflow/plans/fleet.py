"""What trips say about the fleet: taxis busy at once, and fares that don't fit their tariff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.columns import hour_start, micros_between

HOUR = 3_600_000_000


def busy_taxis(trips: DataFrame) -> DataFrame:
    """For each hour the most taxis occupied at one moment, and the mean number.

    A trip occupies a taxi from pickup up to, but not including, dropoff.  Its
    comings and goings are added up per moment before an hour is put in
    order, so an hour's window holds moments and not trips.
    """
    last = F.col("dropoff_datetime") - F.expr("INTERVAL '0.000001' SECOND")
    hours = F.sequence(hour_start("pickup_datetime"), hour_start(last), F.expr("INTERVAL '1' HOUR"))
    parts = trips.select("pickup_datetime", "dropoff_datetime", F.explode(hours).alias("hour_start"))
    come = F.greatest(micros_between("hour_start", "pickup_datetime"), F.lit(0))
    go = F.least(micros_between("hour_start", "dropoff_datetime"), F.lit(HOUR))
    event = lambda at, taxis: F.struct(at.cast("bigint").alias("at"), F.lit(taxis).alias("taxis"))
    events = parts.select("hour_start", F.explode(F.array(event(come, 1), event(go, -1))).alias("e")).select("hour_start", "e.*")
    moments = events.groupBy("hour_start", "at").agg(F.sum("taxis").alias("taxis"))
    busy = F.sum("taxis").over(Window.partitionBy("hour_start").orderBy("at"))
    return moments.withColumn("busy", busy).groupBy("hour_start").agg(
        F.max("busy").alias("peak_taxis"), (-F.sum(F.col("taxis") * F.col("at")) / HOUR).alias("avg_taxis"))


def unusual_fares(trips: DataFrame, k: float = 3) -> DataFrame:
    """Trips whose fare is more than ``k`` standard deviations off the tariff of their rate code.

    The tariff is the least-squares fit of the fare on a constant, the
    distance and the minutes.  Means and covariances come from one partial
    aggregate per rate code.  What the minutes add is fitted to their part
    that the distance doesn't explain, which also settles rate codes where one
    follows from the other.
    """
    minutes = micros_between("pickup_datetime", "dropoff_datetime") / 60_000_000
    fares = trips.where(F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount")).select(
        "vendor_id", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "ratecode_id", "trip_distance", "fare_amount",
        minutes.alias("minutes"))
    x, z, y = "trip_distance", "minutes", "fare_amount"
    sums = fares.groupBy(F.col("ratecode_id").alias("code")).agg(
        *[F.avg(c).alias(f"mean_{c}") for c in (x, z, y)], F.var_pop(x).alias("xx"), F.var_pop(z).alias("zz"),
        F.covar_pop(x, z).alias("xz"), F.covar_pop(x, y).alias("xy"), F.covar_pop(z, y).alias("zy"))
    per_x = lambda c: F.when(F.col("xx") > 1e-20 * F.col(f"mean_{x}") ** 2, F.col(c) / F.col("xx")).otherwise(0.0)
    tariff = sums.withColumns({"by_x": per_x("xy"), "z_by_x": per_x("xz")})
    left = F.col("zz") - F.col("z_by_x") * F.col("xz")
    tariff = tariff.withColumn("by_z", F.when(left > 1e-10 * F.col("zz"), (F.col("zy") - F.col("z_by_x") * F.col("xy")) / left).otherwise(0.0))
    off = lambda c: F.col(c) - F.col(f"mean_{c}")
    expected = F.col(f"mean_{y}") + F.col("by_x") * off(x) + F.col("by_z") * (off(z) - F.col("z_by_x") * off(x))
    fitted = fares.join(tariff, F.col("ratecode_id").eqNullSafe(F.col("code"))).select(*fares.columns, expected.alias("expected_fare"))
    fitted = fitted.drop("minutes").withColumn("excess", F.col(y) - F.col("expected_fare"))
    spread = fitted.groupBy(F.col("ratecode_id").alias("code")).agg(F.sqrt(F.avg(F.col("excess") ** 2)).alias("spread"))
    far = (F.abs("excess") > 0.01) & (F.abs("excess") > k * F.col("spread"))
    return fitted.join(spread, F.col("ratecode_id").eqNullSafe(F.col("code"))).where(far).drop("code", "spread")
