"""Reading and writing the warehouse's Parquet tables.

Tables live in layer folders (``<root>/<layer>/<name>``).  The raw table is
partitioned by pickup year-month so that a load rewrites only the months
its files touch (dynamic partition overwrite) and readers filtering on a
month skip the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.sources.raw import PICKUP_MONTH_PARTITION, by_month_for_write, pickup_month_partition, read_raw


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def materialize(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Replace a layer table in full with ``df`` and return it read back.

    The layer folder is created if absent.  Reading the written table back
    cuts the lineage, so downstream models scan the stored result instead of
    recomputing it.
    """
    path = table_path(root, layer, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_raw_months(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write raw rows partitioned by pickup year-month.

    With the session's dynamic partition overwrite, only the months present
    in ``df`` are replaced; the others are left as they are.
    """
    out = df if PICKUP_MONTH_PARTITION in df.columns else pickup_month_partition(df)
    by_month_for_write(out).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(PICKUP_MONTH_PARTITION).parquet(path)


def rewrite_raw_with_timestamps(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Write a legacy raw table with real timestamps, partitioned by pickup month.

    Values that are already timestamps are not converted again.  Returns the
    rewritten table read back, without the partition column.
    """
    write_raw_months(read_raw(spark, source), dest)
    return read_raw(spark, dest)


def register_layers(spark: SparkSession, root: str, layers: tuple[str, ...] = ("staging", "final")) -> list[str]:
    """Register every table of the layer folders as a temporary view named after it."""
    jvm = spark.sparkContext._jvm
    names = []
    for layer in layers:
        p = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{layer}")
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            continue
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and not name.startswith(("_", ".")):
                spark.read.parquet(st.getPath().toString()).createOrReplaceTempView(name)
                names.append(name)
    return names


def query_tables(spark: SparkSession, root: str, sql: str) -> DataFrame:
    """Run Spark SQL over the warehouse tables, addressed by model name."""
    register_layers(spark, root)
    return spark.sql(sql)
