"""Exact, linearly interpolated quantiles from one count per distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def quantile_row(df: DataFrame, column: str, q: float) -> DataFrame:
    """One row with the q quantile of the non-NULL values of ``column`` as ``observed``.

    Interpolates linearly between the order statistics around position
    q * (n - 1), counted from 0 (for 1, 2 and 100 the 0.99 quantile is
    98.04).  NULL when there are no values.

    The distinct values are dealt into about a hundred ranges, each ordered by
    itself.  A value's rank is its rank within its range plus the counts of
    the ranges below, so no task holds all values.
    """
    counts = df.select(F.col(column).cast("double").alias("v")).where("v is not null").groupBy("v").agg(F.count("*").alias("c"))
    bounds = counts.agg(F.percentile_approx("v", [k / 100 for k in range(1, 100)], 1000).alias("bounds"))
    placed = counts.crossJoin(F.broadcast(bounds)).select("v", "c", F.size(F.filter("bounds", lambda b: b < F.col("v"))).alias("part"))
    sizes = placed.groupBy("part").agg(F.sum("c").alias("n"))
    below = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    position = F.lit(q) * (F.sum("n").over(Window.partitionBy()) - 1)
    sizes = sizes.select("part", below.alias("below"), position.alias("position"))
    within = F.sum("c").over(Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = placed.join(F.broadcast(sizes), "part").select("v", (F.col("below") + within).alias("upto"), "position")
    ends = ranked.agg(F.min(F.when(F.col("upto") > F.floor("position"), F.col("v"))).alias("low"),
                      F.min(F.when(F.col("upto") > F.ceil("position"), F.col("v"))).alias("high"),
                      F.max(F.col("position") - F.floor("position")).alias("part"))
    return ends.select((F.col("low") + F.col("part") * (F.col("high") - F.col("low"))).alias("observed"))


def exact_quantile(df: DataFrame, column: str, q: float) -> float | None:
    return quantile_row(df, column, q).first()["observed"]
