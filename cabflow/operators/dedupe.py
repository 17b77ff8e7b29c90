"""Keep the first row of every key within a group of rows (a file).

A row is first if its window holds none before it.  Asking for a row number
of 1 instead would make Spark sort each input partition before the shuffle
too, to drop repeats early.  Files repeat few keys, so that sort costs memory
and saves nothing.  NULL key parts compare equal here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cabflow.operators.spreading import spread


def is_first(window: WindowSpec) -> Column:
    """Whether a row is the first of its partition in the window's order."""
    return F.lag(F.lit(True)).over(window).isNull()


def keep_first(df: DataFrame, keys: list[str], group: list[str], order: str) -> DataFrame:
    """One row per (group, key): the one with the lowest ``order``."""
    first = is_first(Window.partitionBy(*keys, *group).orderBy(F.col(order).asc()))
    return spread(df, *keys).withColumn("_FIRST", first).where("_FIRST").drop("_FIRST")


def removed_per_group(df: DataFrame, keys: list[str], group: list[str]) -> DataFrame:
    """Per group: rows, distinct keys kept and repeats removed.

    Computed as distinct keys per group (a partial aggregate) rather than by
    ranking rows, since only counts are needed.
    """
    per_key = df.groupBy(*group, *keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(*group).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("kept_rows"),
    ).withColumn("removed_rows", F.col("rows") - F.col("kept_rows"))
