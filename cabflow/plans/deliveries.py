"""Questions about single deliveries: taking one back out, what it changed, and whether the raw table holds it."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.columns import r2, year_month_text
from cabflow.operators.dedupe import keep_first
from cabflow.operators.merge import BIRTH, CARRIES, LOAD_TS, fold_upsert
from cabflow.plans import staging
from cabflow.plans.ingest import path_exists, publish_months, read_raw_table
from cabflow.sources.landing import FILE_ROW, SOURCE_FILE, conform_landing_rows, manifest_columns
from cabflow.sources.raw import BUSINESS_KEY, PICKUP, RAW_SCHEMA

VALUES = [c for c, _ in RAW_SCHEMA if c not in BUSINESS_KEY]


def superseded_files(manifest: DataFrame) -> list[str]:
    """First deliveries for which a corrected one is listed: one name per month at most."""
    m = manifest_columns(manifest)
    first = m.where((F.col("VERSION") == 1) & F.col("FILE_NAME").contains("_v1"))
    later = m.select(F.col("FILE_NAME").alias("LATER"))
    return [r[0] for r in first.join(later, F.regexp_replace("FILE_NAME", "_v1", "_v2") == F.col("LATER"), "left_semi").select("FILE_NAME").collect()]


def _in_months(months: list[str | None]) -> Column:
    month = year_month_text(PICKUP)
    named = F.coalesce(month.isin([m for m in months if m is not None]), F.lit(False))
    return named | month.isNull() if None in months else named


def withdraw_files(spark: SparkSession, live: str, base: DataFrame, log: DataFrame, files: list[str], at: dt.datetime | None = None) -> None:
    """Take loaded files back out of the raw table at ``live``, as if they had never arrived.

    ``base`` is the table before its first load and ``log`` the load log.
    Only the months that the files hold are touched: they are copied to a
    folder beside the table first, then rebuilt from the base and the log
    without this and every earlier withdrawal.  The withdrawn names are
    appended to ``<live>__withdrawn``; the next load finds the table as usual.
    """
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    record = f"{live}__withdrawn"
    gone = spark.createDataFrame([(f, at) for f in files], "FILE_NAME string, WITHDRAWN_AT timestamp_ntz")
    taken = log.join(F.broadcast(gone.select(F.col("FILE_NAME").alias(SOURCE_FILE))), SOURCE_FILE, "left_semi")
    months = [r[0] for r in taken.select(year_month_text(PICKUP)).distinct().collect()]
    if months:
        earlier = spark.read.parquet(record).unionByName(gone) if path_exists(spark, record) else gone
        rest = log.join(earlier.select(F.col("FILE_NAME").alias(SOURCE_FILE)), SOURCE_FILE, "left_anti").where(_in_months(months))
        before = read_raw_table(spark, live, months)
        before.write.parquet(f"{live}__before_withdrawal-{uuid.uuid4().hex[:12]}")
        rebuilt = fold_upsert(base.where(_in_months(months)), rest, BUSINESS_KEY, null_safe=True).drop(BIRTH)
        publish_months(spark, live, rebuilt.select(*before.columns), months)
    gone.write.mode("append").parquet(record)


def monthly_restatements(base: DataFrame, log: DataFrame, manifest: DataFrame, window_end: dt.date) -> DataFrame:
    """Each delivered month's trips and revenue when it was published, and after all loads since.

    A month is published when its last first-version file arrives.  Its state
    then and now are two views of the table; one fold over the load log builds
    both, as a logged row belongs to the published view if it was loaded by the
    time its own pickup month was published.
    """
    published = manifest_columns(manifest).where("VERSION = 1").groupBy(F.col("YEAR_MONTH").alias("year_month")).agg(
        F.max("ARRIVED_AT").alias("published_at"))
    timed = log.join(published, F.date_format(PICKUP, "yyyy-MM") == F.col("year_month"))
    both, now = F.array(F.lit("published"), F.lit("current")), F.array(F.lit("current"))
    batches = timed.withColumn("VIEW", F.explode(F.when(F.col(LOAD_TS) <= F.col("published_at"), both).otherwise(now)))
    target = base.withColumn("VIEW", F.explode(both))
    table = fold_upsert(target, batches.drop("year_month", "published_at"), [*BUSINESS_KEY, "VIEW"], null_safe=True)
    keep = F.lit(True)
    for _, rule in staging.staging_rules(window_end=window_end):
        keep = keep & rule
    view = lambda name, value: F.when(F.col("VIEW") == name, value)
    amount = F.col("TOTAL_AMOUNT")
    sums = table.where(keep).groupBy(year_month_text(PICKUP).alias("year_month")).agg(
        F.count(view("published", F.lit(1))).alias("published_trips"), r2(F.sum(view("published", amount))).alias("published_revenue"),
        F.count(view("current", F.lit(1))).alias("current_trips"), r2(F.sum(view("current", amount))).alias("current_revenue"))
    figures = published.join(sums, "year_month", "left").na.fill(0, sums.columns[1:])
    return figures.select("year_month", "published_at", *sums.columns[1:], (F.col("current_trips") - F.col("published_trips")).alias("trips_change"),
                          r2(F.col("current_revenue") - F.col("published_revenue")).alias("revenue_change"))


def _without_nan(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if t in ("double", "float") else F.col(c) for c, t in df.dtypes])


def _same_key(prefix: str) -> Column:
    same = F.lit(True)
    for k in BUSINESS_KEY:
        same = same & F.col(k).eqNullSafe(F.col(prefix + k))
    return same


def reconcile(raw: DataFrame, rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """For each landing file how many of its trips the raw table holds as delivered, holds differently, or lacks.

    A trip is found by its business key and agrees if one raw row with that
    key equals it in every other column that the file carries and the raw
    table has.  NULL equals NULL.  Repeated raw rows count once.
    """
    m = manifest_columns(manifest)
    carried = m.select(F.col("FILE_NAME").alias(SOURCE_FILE), F.transform("COLUMNS", lambda c: F.upper(c)).alias(CARRIES))
    delivered = keep_first(conform_landing_rows(rows), BUSINESS_KEY, [SOURCE_FILE], FILE_ROW).join(carried, SOURCE_FILE)
    compared = [c for c in VALUES if c in raw.columns]
    held = _without_nan(raw).select(*[F.col(c).alias("_R_" + c) for c in BUSINESS_KEY + compared]).distinct().withColumn("_R", F.lit(True))
    agrees = F.col("_R")
    for c in compared:
        agrees = agrees & (~F.array_contains(CARRIES, c) | F.col(c).eqNullSafe(F.col("_R_" + c)))
    trips = delivered.join(held, _same_key("_R_"), "left").groupBy(SOURCE_FILE, FILE_ROW).agg(
        F.max(F.coalesce("_R", F.lit(False))).alias("found"), F.max(F.coalesce(agrees, F.lit(False))).alias("agrees"))
    counts = trips.groupBy(F.col(SOURCE_FILE).alias("FILE_NAME")).agg(
        F.count(F.lit(1)).alias("delivered_trips"), F.count_if("agrees").alias("agreeing_trips"),
        F.count_if(F.col("found") & ~F.col("agrees")).alias("differing_trips"), F.count_if(~F.col("found")).alias("missing_trips"))
    return m.join(counts, "FILE_NAME", "left").na.fill(0, counts.columns[1:]).select(
        F.col("FILE_NAME").alias("file_name"), F.col("YEAR_MONTH").alias("year_month"), *counts.columns[1:])


def undelivered_rows(raw: DataFrame, rows: DataFrame) -> DataFrame:
    """Raw rows whose business key is in no landing file."""
    keys = conform_landing_rows(rows).select(*[F.col(k).alias("_D_" + k) for k in BUSINESS_KEY]).distinct()
    return _without_nan(raw).join(keys, _same_key("_D_"), "left_anti")
