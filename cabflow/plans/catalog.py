"""A catalogue of stored tables: every column with its type, gaps, distinct values and range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBERS = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
TIMES = ("date", "timestamp", "timestamp_ntz")


def describe_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of a table.

    Rows are counted per column and value first, in one pass over the table,
    so each distinct value travels once per task.  NaN counts as NULL.
    """
    cells = []
    for position, (name, kind) in enumerate(df.dtypes, 1):
        value, kind = F.col(f"`{name}`"), kind.partition("(")[0]
        if kind in ("float", "double"):
            value = F.when(~F.isnan(value), value + F.lit(0.0))  # -0.0 is 0.0
        cells.append(F.struct(F.lit(position).alias("position"), value.cast("string").alias("value"),
                              (value if kind in NUMBERS else F.lit(None)).cast("double").alias("number"),
                              (value if kind in TIMES else F.lit(None)).cast("timestamp_ntz").alias("time")))
    values = df.select(F.inline(F.array(*cells))).groupBy("position", "value", "number", "time").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("position").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"), F.min("time").alias("min_time"), F.max("time").alias("max_time"))
    columns = df.sparkSession.createDataFrame(
        [(table_name, name, position, kind) for position, (name, kind) in enumerate(df.dtypes, 1)],
        "table_name string, column_name string, position int, data_type string")
    return columns.join(found, "position", "left").na.fill(0, ["row_count", "null_count", "distinct_count"]).select(
        *columns.columns, *found.columns[1:])


def catalog(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [describe_columns(df, name) for name, df in tables.items()])
