"""Judge landing files before they are loaded, and load only those that pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.columns import year_month_text
from cabflow.plans.ingest import load_files, path_exists
from cabflow.sources.landing import SOURCE_FILE, conform_landing_rows, manifest_columns
from cabflow.sources.raw import BUSINESS_KEY, PICKUP

DECISION = ("file_name string, year_month string, arrived_at timestamp_ntz, delivered_trips bigint, own_month_trips bigint, "
            "lost_columns array<string>, decision string")


def screen_files(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per landing file its trips, how many belong to its month, the columns it lost, and whether to load or hold it.

    A column is lost if a file that arrived earlier, for the same or an
    earlier month, had it.  A file is held if it is empty, has lost a column,
    or if most of its trips belong to other months.
    """
    m = manifest_columns(manifest).withColumn("COLUMNS", F.transform("COLUMNS", lambda c: F.upper(c)))
    known = sorted(r[0] for r in m.select(F.explode("COLUMNS")).distinct().collect())
    each = m.select("FILE_NAME", "YEAR_MONTH", "ARRIVED_AT", "COLUMNS",
                    F.explode(F.array(*map(F.lit, known)).cast("array<string>")).alias("name"))
    each = each.withColumn("carried", F.expr("array_contains(COLUMNS, name)"))
    earlier = Window.partitionBy("name").orderBy("ARRIVED_AT", "FILE_NAME").rowsBetween(Window.unboundedPreceding, -1)
    each = each.withColumn("since", F.min(F.when(F.col("carried"), F.col("YEAR_MONTH"))).over(earlier))
    lost = each.where(~F.col("carried") & (F.col("since") <= F.col("YEAR_MONTH"))).groupBy("FILE_NAME").agg(
        F.array_sort(F.collect_list("name")).alias("lost_columns"))
    trips = conform_landing_rows(rows).select(SOURCE_FILE, *BUSINESS_KEY).distinct().groupBy(
        F.col(SOURCE_FILE).alias("FILE_NAME"), year_month_text(PICKUP).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    counts = m.join(trips, "FILE_NAME", "left").groupBy("FILE_NAME", "YEAR_MONTH", "ARRIVED_AT").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("delivered_trips"),
        F.coalesce(F.sum(F.when(F.col("month") == F.col("YEAR_MONTH"), F.col("n"))), F.lit(0)).alias("own_month_trips"))
    judged = counts.join(lost, "FILE_NAME", "left").withColumn("lost_columns", F.coalesce("lost_columns", F.array().cast("array<string>")))
    hold = (F.col("delivered_trips") == 0) | (F.size("lost_columns") > 0) | (F.col("own_month_trips") * 2 < F.col("delivered_trips"))
    return judged.select(F.col("FILE_NAME").alias("file_name"), F.col("YEAR_MONTH").alias("year_month"), F.col("ARRIVED_AT").alias("arrived_at"),
                         "delivered_trips", "own_month_trips", "lost_columns", F.when(hold, "hold").otherwise("load").alias("decision"))


def load_screened(spark: SparkSession, live: str, rows: DataFrame, manifest: DataFrame, released: tuple[str, ...] = ()) -> DataFrame:
    """Load the files that pass, and those ``released`` by hand, into the raw table at ``live``.

    Files loaded by an earlier call are left alone; held ones are judged again
    and stay unloaded until they are released.  Every decision is appended to
    ``<live>__decisions`` once its file is loaded, so a call that stops before
    its end can be made again.  Returns the decisions of this call.
    """
    record = f"{live}__decisions"
    judged = screen_files(rows, manifest)
    if path_exists(spark, record):
        judged = judged.join(spark.read.parquet(record).where("loaded").select("file_name"), "file_name", "left_anti")
    decided = [(*r, r.decision == "load" or r.file_name in released) for r in judged.collect()]  # one row per file
    names = [d[0] for d in decided if d[-1]]
    load_files(spark, live, rows, manifest.where(F.col("file_name").isin(names)), order=["ARRIVED_AT", "FILE_NAME"], null_safe=True)
    out = spark.createDataFrame(decided, f"{DECISION}, loaded boolean")
    out.write.mode("append").parquet(record)
    return out
