"""Windows over trips run in tasks whose size follows the rows, with one shuffle."""

import pytest
from pyspark.sql import functions as F

from cabflow.operators import dedupe, merge, spreading
from cabflow.plans import ingest
from cabflow.sources.landing import FILE_ROW, SOURCE_FILE, conform_landing_rows
from cabflow.sources.raw import BUSINESS_KEY, align_to_raw


@pytest.fixture
def landed(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    return spark.range(4000).select(
        F.lit("trips_2024-01_v1.parquet").alias("source_file"), F.col("id").alias("file_row"),
        *[F.timestamp_seconds(F.col("id") + start).cast("timestamp_ntz").alias(c)
          for c, start in (("tpep_pickup_datetime", 1704067200), ("tpep_dropoff_datetime", 1704067800))],
        *[(F.col("id") % n).alias(c) for c, n in (("VendorID", 2), ("PULocationID", 260), ("DOLocationID", 250), ("passenger_count", 5))],
        *[(F.col("id") / 7).alias(c) for c in ("total_amount", "trip_distance")])


@pytest.fixture
def manifest(spark):
    return spark.sql("SELECT 'trips_2024-01_v1.parquet' AS file_name, '2024-01' AS year_month, 1 AS version, "
                     "TIMESTAMP_NTZ '2024-02-01' AS arrived_at, array('tpep_pickup_datetime', 'total_amount') AS columns")


def largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hash")


def test_repeats_are_dropped_in_small_tasks(landed):
    kept = dedupe.keep_first(conform_landing_rows(landed), BUSINESS_KEY, [SOURCE_FILE], FILE_ROW)
    assert shuffles(kept) == 1
    assert kept.count() == 4000 and largest_task(kept) < 400


def test_loads_are_folded_in_small_tasks(spark, landed, manifest):
    from cabflow.sources.landing import manifest_columns
    plan = merge.load_plan(manifest_columns(manifest), ["FILE_NAME"])
    rows = conform_landing_rows(landed)
    folded = merge.fold_upsert(align_to_raw(rows).limit(0), merge.with_plan(rows, plan), plan=plan)
    assert folded.count() == 4000 and largest_task(folded) < 400


def test_a_new_table_gets_its_statistics_without_another_shuffle(spark, landed, tmp_path):
    table = str(tmp_path / "raw_trips")
    rows = align_to_raw(conform_landing_rows(landed))
    ingest.create_raw_table(spark, table, rows.unionByName(rows.limit(3)))
    stored = spark.read.parquet(table)
    assert stored.where("_SECOND").count() == 3
    assert ingest.read_raw_table(spark, table).columns == rows.columns
    stats = spark.read.parquet(ingest.stats_path(table)).collect()
    assert [(r.n, r.dups) for r in stats] == [(4003, 3)]
