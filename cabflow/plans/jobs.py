"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds Parquet tables named ``raw_trips``, ``trip_files`` and
``landing_files``.  Every job returns a DataFrame; jobs that also write
tables put them in a fresh folder under the session's checkpoint folder and
return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import session as S
from cabflow.operators import checks as C
from cabflow.plans import marts, quality, reports, staging, star
from cabflow.sources.raw import read_raw


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy raw table with its integer times read as wall-clock timestamps."""
    S.prepare(spark)
    return read_raw(spark, f"{tables_dir.rstrip('/')}/raw_trips.parquet")


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_trips(raw_table(spark, tables_dir))


def as_table(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write a model as its own table in a fresh warehouse folder and return it read back."""
    from cabflow.sources.tables import materialize
    return materialize(df, S.run_dir(spark, name), layer, name)


log = logging.getLogger(__name__)

LAST_DELIVERED_DAY = dt.date(2025, 12, 31)


def tested_table(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write a model, run its configured checks on what was stored, and return it read back.

    The results are kept beside the table; checks that fail are logged and do
    not stop the job.
    """
    from cabflow.sources.tables import materialize
    root = S.run_dir(spark, name)
    stored = materialize(df, root, layer, name)
    results = materialize(C.run_table_checks(stored, name, quality.full_suite()[name]), root, "audit", f"{name}_checks")
    for r in results.where("status != 'pass'").collect():
        log.warning("%s: %s(%s) has %s failures (%s)", name, r.check_name, r.column_name, r.failures, r.status)
    return stored


# --- staging ---------------------------------------------------------------

def clean_trips_job(spark, tables_dir):
    return as_table(spark, staged(spark, tables_dir), "staging", "clean_trips")


def clean_trips_strict_job(spark, tables_dir):
    return staging.clean_trips_strict(raw_table(spark, tables_dir))


def clean_trips_basic_job(spark, tables_dir):
    return staging.clean_trips_basic(raw_table(spark, tables_dir))


def trip_metrics_job(spark, tables_dir):
    return staging.trip_metrics(staged(spark, tables_dir))


def quarantine_invalid_trips_job(spark, tables_dir):
    rejected = staging.quarantine_invalid_trips(raw_table(spark, tables_dir))
    return as_table(spark, rejected, "audit", "quarantined_trips")


def trip_surrogate_keys_job(spark, tables_dir):
    from cabflow.operators.history import with_trip_key
    return with_trip_key(staged(spark, tables_dir))


# --- star schema -----------------------------------------------------------

def fact_trips_job(spark, tables_dir):
    return tested_table(spark, star.fact_trips(staged(spark, tables_dir)), "final", "fact_trips")


def dim_date_job(spark, tables_dir):
    return tested_table(spark, star.dim_date(staged(spark, tables_dir)), "final", "dim_date")


def dim_location_job(spark, tables_dir):
    return tested_table(spark, star.dim_location(staged(spark, tables_dir)), "final", "dim_location")


def dim_payment_type_job(spark, tables_dir):
    return as_table(spark, star.dim_payment_type(spark), "final", "dim_payment_type")


def dim_rate_code_job(spark, tables_dir):
    return as_table(spark, star.dim_rate_code(spark), "final", "dim_rate_code")


def _stored_star(spark, tables_dir) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fact rows, and the date and zone dimensions as stored tables."""
    stg = clean_trips_job(spark, tables_dir)
    return (star.fact_trips(stg), as_table(spark, star.dim_date(stg), "final", "dim_date"),
            as_table(spark, star.dim_location(stg), "final", "dim_location"))


def star_view_job(spark, tables_dir):
    return star.star_view(*_stored_star(spark, tables_dir), star.dim_payment_type(spark), star.dim_rate_code(spark))


def top_borough_months_job(spark, tables_dir):
    return reports.top_borough_months(*_stored_star(spark, tables_dir))


def zones_per_borough_job(spark, tables_dir):
    return reports.zones_per_borough(star.dim_location(staged(spark, tables_dir)))


def od_borough_flows_job(spark, tables_dir):
    return reports.od_borough_flows(star.star_view_of_staging(staged(spark, tables_dir)))


def tips_by_payment_job(spark, tables_dir):
    stg = staged(spark, tables_dir)
    return reports.tips_by_payment(star.fact_trips(stg), star.dim_payment_type(spark), bounded=True)


def trips_by_borough_job(spark, tables_dir):
    return reports.trips_by_borough_of_star(star.star_view_of_staging(staged(spark, tables_dir)))


# --- marts -----------------------------------------------------------------

def daily_summary_job(spark, tables_dir):
    return tested_table(spark, marts.daily_summary(staged(spark, tables_dir)), "final", "daily_summary")


def zone_analysis_job(spark, tables_dir):
    return tested_table(spark, marts.zone_analysis(staged(spark, tables_dir)), "final", "zone_analysis")


def hourly_patterns_job(spark, tables_dir):
    return tested_table(spark, marts.hourly_patterns(staged(spark, tables_dir)), "final", "hourly_patterns")


def hour_of_day_profile_job(spark, tables_dir):
    return marts.hour_of_day_profile(staged(spark, tables_dir))


# --- reports ---------------------------------------------------------------

def temporal_coverage_job(spark, tables_dir):
    return reports.temporal_coverage(raw_table(spark, tables_dir))


def duplicate_groups_job(spark, tables_dir):
    return reports.duplicate_groups(raw_table(spark, tables_dir))


def monthly_trend_job(spark, tables_dir):
    return reports.monthly_trend(staged(spark, tables_dir))


def top_pickup_zones_job(spark, tables_dir):
    return reports.top_pickup_zones(staged(spark, tables_dir))


def peak_hours_job(spark, tables_dir):
    return reports.peak_hours(staged(spark, tables_dir))


def demand_heatmap_job(spark, tables_dir):
    return reports.demand_heatmap(staged(spark, tables_dir))


def revenue_by_weekday_job(spark, tables_dir):
    return reports.revenue_by_weekday(staged(spark, tables_dir))


def zone_revenue_job(spark, tables_dir):
    return reports.zone_revenue(staged(spark, tables_dir))


def speed_by_period_job(spark, tables_dir):
    return reports.speed_by_period(staging.trip_metrics(staged(spark, tables_dir)))


def headline_kpis_job(spark, tables_dir):
    return reports.headline_kpis(staged(spark, tables_dir))


def trips_by_distance_band_job(spark, tables_dir):
    return reports.trips_by_distance_band(staging.trip_metrics(staged(spark, tables_dir)))


def defect_profile_job(spark, tables_dir):
    return reports.defect_profile(raw_table(spark, tables_dir))


def volume_anomalies_job(spark, tables_dir):
    return reports.volume_anomalies(staged(spark, tables_dir))


def approx_distance_quantiles_job(spark, tables_dir):
    return reports.approx_distance_quantiles(staged(spark, tables_dir))


def approx_distinct_routes_per_day_job(spark, tables_dir):
    return reports.approx_distinct_routes_per_day(staged(spark, tables_dir))


def approx_top_pickup_zones_job(spark, tables_dir):
    return reports.heavy_pickup_zones(staged(spark, tables_dir))


def distance_outliers_job(spark, tables_dir, q: float = 0.99):
    from cabflow.operators.quantiles import exact_quantile
    raw = raw_table(spark, tables_dir)
    threshold = exact_quantile(raw, "TRIP_DISTANCE", q)
    if threshold is None:
        return raw.where(F.lit(False)).withColumn("threshold", F.lit(None).cast("double"))
    return raw.where(F.col("TRIP_DISTANCE") > F.lit(threshold)).withColumn(
        "threshold", F.lit(threshold).cast("double"))


# --- quality ---------------------------------------------------------------

def model_tables(spark: SparkSession, stg: DataFrame) -> dict[str, DataFrame]:
    """The nine warehouse models built from one staging frame."""
    return {
        "clean_trips": stg,
        "daily_summary": marts.daily_summary(stg),
        "zone_analysis": marts.zone_analysis(stg),
        "hourly_patterns": marts.hourly_patterns(stg),
        "dim_date": star.dim_date(stg),
        "dim_location": star.dim_location(stg),
        "dim_payment_type": star.dim_payment_type(spark),
        "dim_rate_code": star.dim_rate_code(spark),
        "fact_trips": star.fact_trips(stg),
    }


def _checks_job(spark, tables_dir, suite: dict[str, list[C.Check]]):
    tables = model_tables(spark, staged(spark, tables_dir))
    return C.run_suite(tables, {t: cs for t, cs in suite.items() if cs})


def check_not_null_job(spark, tables_dir):
    return _checks_job(spark, tables_dir, quality.not_null_checks())


def check_unique_job(spark, tables_dir):
    return _checks_job(spark, tables_dir, quality.unique_checks())


def check_compound_unique_job(spark, tables_dir):
    return _checks_job(spark, tables_dir, quality.compound_unique_checks())


def check_ranges_job(spark, tables_dir):
    return _checks_job(spark, tables_dir, quality.range_checks())


def check_time_ranges_job(spark, tables_dir):
    return _checks_job(spark, tables_dir, quality.time_range_checks())


def check_in_set_job(spark, tables_dir):
    return _checks_job(spark, tables_dir, quality.in_set_checks())


def check_pair_greater_job(spark, tables_dir):
    return _checks_job(spark, tables_dir, quality.pair_greater_checks())


def check_row_count_job(spark, tables_dir):
    return _checks_job(spark, tables_dir, quality.row_count_checks())


def check_distance_quantile_job(spark, tables_dir):
    return _checks_job(spark, tables_dir, quality.quantile_checks())


def check_ratecode_99_ratio_job(spark, tables_dir):
    return _checks_job(spark, tables_dir, quality.ratio_checks())


def check_mean_bounds_job(spark, tables_dir, column: str = "trip_distance", lo: float = 0.1, hi: float = 100):
    return _checks_job(spark, tables_dir, {"clean_trips": [C.mean(column, lo, hi)]})


def draft_staging_checks_job(spark, tables_dir):
    strict = staging.clean_trips_strict(raw_table(spark, tables_dir))
    return C.run_table_checks(strict, "clean_trips_strict", quality.draft_suite())


def check_tip_plausible_job(spark, tables_dir, lo: float = 0.0, hi: float = 100.0):
    return quality.tip_plausibility(staged(spark, tables_dir), lo, hi)


def check_references_job(spark, tables_dir):
    stg = staged(spark, tables_dir)
    return quality.reference_violations(star.fact_trips(stg), star.dim_location(stg),
                                        star.dim_payment_type(spark), star.dim_rate_code(spark))


def source_freshness_job(spark, tables_dir, as_of=dt.datetime(2024, 10, 1)):
    return quality.freshness(raw_table(spark, tables_dir), as_of)


def migrate_raw_times_job(spark, tables_dir):
    """Rewrite the legacy raw table with real timestamps, partitioned by pickup month."""
    from cabflow.sources.tables import rewrite_raw_with_timestamps
    return rewrite_raw_with_timestamps(spark, f"{tables_dir.rstrip('/')}/raw_trips.parquet",
                                       S.run_dir(spark, "migrate_raw_times") + "/raw_trips")


# --- landing and loading -----------------------------------------------------

def _landing(spark, tables_dir):
    return table(spark, tables_dir, "trip_files"), table(spark, tables_dir, "landing_files")


def _raw_rows_for_table(spark, tables_dir) -> DataFrame:
    from cabflow.sources.raw import align_to_raw
    return align_to_raw(raw_table(spark, tables_dir))


def _output(df: DataFrame) -> DataFrame:
    from cabflow.sources.raw import align_to_raw
    return align_to_raw(df)


def conform_landing_rows_job(spark, tables_dir):
    from cabflow.sources.landing import conform_landing_rows
    from cabflow.sources.raw import RAW_COLUMNS
    rows, _ = _landing(spark, tables_dir)
    return conform_landing_rows(rows).select("SOURCE_FILE", "FILE_ROW", *RAW_COLUMNS)


def dedupe_landing_files_job(spark, tables_dir):
    from cabflow.operators.dedupe import removed_per_group
    from cabflow.plans.ingest import dedupe_landing
    from cabflow.sources.landing import SOURCE_FILE, conform_landing_rows
    from cabflow.sources.raw import BUSINESS_KEY
    rows, _ = _landing(spark, tables_dir)
    for r in removed_per_group(conform_landing_rows(rows), BUSINESS_KEY, [SOURCE_FILE]).collect():
        log.info("%s: %s repeated rows removed", r[SOURCE_FILE], r["removed_rows"])
    return dedupe_landing(rows)


def evolve_raw_schema_job(spark, tables_dir):
    from cabflow.plans.ingest import evolve_schema, evolved_columns, file_schemas
    from cabflow.sources.landing import conform_landing_rows, manifest_columns, widened_type
    rows, manifest = _landing(spark, tables_dir)
    raw = raw_table(spark, tables_dir)
    types = {f.name.upper(): widened_type(f.dataType) for f in rows.schema}
    for file, column, kept, own in evolve_schema(list(raw.dtypes), file_schemas(types, manifest_columns(manifest)))[2]:
        log.warning("type conflict: %s carries %s as %s; the table keeps %s", file, column, own, kept)
    return evolved_columns(spark, list(raw.dtypes), conform_landing_rows(rows), manifest)


def load_into_new_table(spark, tables_dir, *, year_month: str | None = None, null_safe: bool = False,
                        at=staging.DEFAULT_AT, stamp_arrival: bool = False, order=None, name="raw"):
    """Copy the legacy raw table into a fresh partitioned table and load files onto it.

    Returns (table path, audit path, load report).
    """
    from cabflow.functions.columns import ntz_lit
    from cabflow.plans.ingest import create_raw_table, load_files
    root = S.run_dir(spark, name)
    path, audit = f"{root}/raw_trips", f"{root}/load_audit"
    # The table starts with the legacy table's own columns; the load adds new ones.
    create_raw_table(spark, path, raw_table(spark, tables_dir))
    rows, manifest = _landing(spark, tables_dir)
    if year_month is not None:
        manifest = manifest.where(F.col("year_month") == year_month)
    report = load_files(spark, path, rows, manifest, order=order, null_safe=null_safe,
                        load_ts=None if stamp_arrival else ntz_lit(at), audit_table=audit)
    return path, audit, report


def _loaded(spark, tables_dir, **kw) -> DataFrame:
    from cabflow.plans.ingest import read_raw_table
    path, _, _ = load_into_new_table(spark, tables_dir, **kw)
    return _output(read_raw_table(spark, path))


def ingest_landing_files_job(spark, tables_dir, at=staging.DEFAULT_AT):
    return _loaded(spark, tables_dir, at=at, name="ingest")


def upsert_trips_job(spark, tables_dir, month: str = "2024-03", at=staging.DEFAULT_AT):
    return _loaded(spark, tables_dir, year_month=month, at=at, name="upsert")


def upsert_trips_null_safe_job(spark, tables_dir, month: str = "2024-03", at=staging.DEFAULT_AT):
    return _loaded(spark, tables_dir, year_month=month, at=at, null_safe=True, name="upsert-null-safe")


def load_audit_job(spark, tables_dir, at=staging.DEFAULT_AT):
    from cabflow.functions.columns import ntz_lit
    from cabflow.operators.merge import table_audit
    return table_audit(ingest_landing_files_job(spark, tables_dir, at), ntz_lit(at))


def audit_history_job(spark, tables_dir, at=staging.DEFAULT_AT):
    _, audit, _ = load_into_new_table(spark, tables_dir, at=at, name="audit")
    return spark.read.parquet(audit).select(
        F.col("FILE_NAME").alias("file_name"), "timestamp", "total_rows", "duplicate_groups", "buffer_rows",
        "min_distance", "max_distance", "avg_distance")


def staging_after_load_job(spark, tables_dir, at=staging.DEFAULT_AT):
    stg = staging.clean_trips(ingest_landing_files_job(spark, tables_dir, at), at)
    return as_table(spark, stg, "staging", "clean_trips")


def missing_months_job(spark, tables_dir, as_of=dt.datetime(2025, 6, 15)):
    from cabflow.plans.ingest import missing_months
    return missing_months(table(spark, tables_dir, "landing_files"), as_of)


def late_arrivals_by_file_job(spark, tables_dir):
    from cabflow.plans.ingest import late_arrivals
    rows, manifest = _landing(spark, tables_dir)
    return late_arrivals(rows, manifest)


def file_reissue_changes_job(spark, tables_dir):
    from cabflow.plans.ingest import reissue_changes
    rows, manifest = _landing(spark, tables_dir)
    return reissue_changes(rows, manifest)


# --- time travel over the load log ------------------------------------------

ARRIVAL_ORDER = ["ARRIVED_AT", "FILE_NAME"]
ALWAYS = dt.datetime(9999, 1, 1)


def _load_log(spark, tables_dir):
    from cabflow.plans.timetravel import write_load_log
    rows, manifest = _landing(spark, tables_dir)
    log = S.run_dir(spark, "load-log") + "/load_log"
    write_load_log(spark, rows, manifest, log, ARRIVAL_ORDER)
    return spark.read.parquet(log)


def raw_as_of_job(spark, tables_dir, t=dt.datetime(2025, 1, 1), offset_seconds: float = 0):
    from cabflow.plans.timetravel import table_as_of
    return _output(table_as_of(_raw_rows_for_table(spark, tables_dir), _load_log(spark, tables_dir), t,
                               offset_seconds))


def current_raw(spark, tables_dir) -> DataFrame:
    """The raw table after every delivery, stored and read back."""
    return as_table(spark, raw_as_of_job(spark, tables_dir, ALWAYS), "raw", "raw_trips")


def withdraw_deliveries_job(spark, tables_dir, files: list[str] | None = None):
    """The raw table as if ``files`` had never arrived; by default the first deliveries that were corrected later."""
    from cabflow.plans.deliveries import superseded_files, withdraw_files
    from cabflow.plans.ingest import create_raw_table, read_raw_table
    from cabflow.plans.timetravel import table_as_of
    base, log = _raw_rows_for_table(spark, tables_dir), _load_log(spark, tables_dir)
    live = S.run_dir(spark, "withdraw") + "/raw_trips"
    create_raw_table(spark, live, table_as_of(base, log, ALWAYS), in_ranges=True)
    withdraw_files(spark, live, base, log, superseded_files(table(spark, tables_dir, "landing_files")) if files is None else files)
    return _output(read_raw_table(spark, live))


def monthly_restatements_job(spark, tables_dir, window_end: dt.date = LAST_DELIVERED_DAY):
    """Trips and revenue of each month when it was first published, and now."""
    from cabflow.plans.deliveries import monthly_restatements
    return monthly_restatements(_raw_rows_for_table(spark, tables_dir), _load_log(spark, tables_dir),
                                table(spark, tables_dir, "landing_files"), window_end)


def reconcile_raw_with_files_job(spark, tables_dir):
    """For each landing file how many of its trips the legacy raw table holds; rows no file delivered are stored apart."""
    from cabflow.plans.deliveries import reconcile, undelivered_rows
    rows, manifest = _landing(spark, tables_dir)
    raw = raw_table(spark, tables_dir)
    unknown = as_table(spark, undelivered_rows(raw, rows), "audit", "undelivered_rows")
    log.info("%s raw rows have a business key that no file delivered", unknown.count())
    return reconcile(raw, rows, manifest)


def net_out_reversals_job(spark, tables_dir):
    """Each month's revenue without the fares that a reversal cancelled; the cancelled trips are stored apart."""
    from cabflow.plans.reversals import monthly_net_revenue, reversed_trips, trips_with_refunds
    trips = as_table(spark, trips_with_refunds(current_raw(spark, tables_dir)), "staging", "trips_with_refunds")
    return monthly_net_revenue(trips, as_table(spark, reversed_trips(trips), "final", "reversed_trips"))


def trace_trips_job(spark, tables_dir, window_end: dt.date = LAST_DELIVERED_DAY):
    """Every raw row with the delivery that brought it, the one that last changed it, and whether staging takes it."""
    from cabflow.plans.tracing import trace_rows
    return trace_rows(_raw_rows_for_table(spark, tables_dir), _load_log(spark, tables_dir), window_end)


def current_trips_job(spark, tables_dir):
    """One row per real trip in its latest delivered state; current and cancelled trips are stored as a table each."""
    from cabflow.plans.tracing import latest_states
    latest = latest_states(*_landing(spark, tables_dir))
    path = S.run_dir(spark, "current-trips") + "/trips"
    latest.write.partitionBy("cancelled").parquet(path)
    return spark.read.schema(latest.schema).parquet(path).where("not cancelled").drop("cancelled")


def screen_deliveries_job(spark, tables_dir):
    """The decision on each landing file; those that pass are loaded into the raw table."""
    from cabflow.plans.ingest import create_raw_table
    from cabflow.plans.screening import load_screened
    live = S.run_dir(spark, "screened") + "/raw_trips"
    create_raw_table(spark, live, _raw_rows_for_table(spark, tables_dir))
    return load_screened(spark, live, *_landing(spark, tables_dir)).drop("loaded")


def compare_loads_job(spark, tables_dir, before=dt.datetime(2024, 12, 31), after=dt.datetime(2025, 12, 31)):
    from cabflow.plans.timetravel import compare_counts
    return compare_counts(_raw_rows_for_table(spark, tables_dir), _load_log(spark, tables_dir), before, after)


def backup_restore_raw_job(spark, tables_dir, t=dt.datetime(2025, 1, 1)):
    from cabflow.plans.timetravel import backup_and_restore
    root = S.run_dir(spark, "backup")
    base = _raw_rows_for_table(spark, tables_dir)
    log = _load_log(spark, tables_dir)
    return _output(backup_and_restore(spark, base, log, t, root))


# --- history -----------------------------------------------------------------

def snapshot_history(spark, tables_dir) -> DataFrame:
    """Type-2 history after one snapshot per landing file, in arrival order; written and read back."""
    from cabflow.operators.history import SNAPSHOT_COLUMNS, scd2_replay
    from cabflow.operators.merge import SEQ, load_plan, prepare_batches
    from cabflow.operators.spreading import tasks_for
    from cabflow.sources.landing import conform_landing_rows, manifest_columns
    rows, manifest = _landing(spark, tables_dir)
    plan = load_plan(manifest_columns(manifest), ARRIVAL_ORDER)
    first = plan.where(F.col(SEQ) == 1).select("ARRIVED_AT").first()
    base = _raw_rows_for_table(spark, tables_dir)
    if first is None:  # no run yet: an empty history
        base, first = base.limit(0), {"ARRIVED_AT": staging.DEFAULT_AT}
    history = scd2_replay(base, prepare_batches(conform_landing_rows(rows), plan), plan, first["ARRIVED_AT"],
                          tasks=tasks_for(base, rows))
    path = S.run_dir(spark, "snapshot") + "/scd_clean_trips"
    history.select(*SNAPSHOT_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def snapshot_trips_job(spark, tables_dir):
    return snapshot_history(spark, tables_dir)


def snapshot_closed_versions_job(spark, tables_dir):
    return snapshot_history(spark, tables_dir).where(F.col("valid_to").isNotNull())


def snapshot_version_counts_job(spark, tables_dir):
    h = snapshot_history(spark, tables_dir)
    return h.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("valid_to").isNull()).alias("open_rows"),
        F.count_if(F.col("valid_to").isNotNull()).alias("closed_rows"),
    )


def snapshot_as_of_job(spark, tables_dir, t=dt.datetime(2025, 6, 30)):
    from cabflow.functions.columns import ntz_lit
    h = snapshot_history(spark, tables_dir)
    at = ntz_lit(t)
    return h.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# --- the model build and the suite --------------------------------------------

def build_warehouse_job(spark, tables_dir, at=staging.DEFAULT_AT):
    from cabflow.plans.warehouse import build_models
    root = S.run_dir(spark, "warehouse")
    return build_models(spark, raw_table(spark, tables_dir), root, at).counts


def run_quality_suite_job(spark, tables_dir, at=staging.DEFAULT_AT):
    from cabflow.plans.warehouse import build_models, record_results
    root = S.run_dir(spark, "suite")
    built = build_models(spark, raw_table(spark, tables_dir), root, at, suite=quality.full_suite())
    return record_results(spark, built.results, root, at)


def publish_tested_models_job(spark, tables_dir, at=staging.DEFAULT_AT, window_end: dt.date = LAST_DELIVERED_DAY):
    """All models over everything delivered so far, each published only if its checks pass."""
    from cabflow.plans.warehouse import publish_models
    raw = current_raw(spark, tables_dir)
    published = publish_models(spark, raw, S.run_dir(spark, "published"), at, (staging.WINDOW_START, window_end))
    return published.select("model_name", "row_count", "checks", "errors", "warnings", "status")


WAREHOUSE_QUESTION = """
SELECT d.year, d.quarter, z.borough, p.payment_type_label, count(*) AS total_trips,
       round(round(sum(f.total_amount), 8), 2) AS total_revenue, round(round(sum(f.tip_amount), 8), 2) AS total_tips
FROM fact_trips f
LEFT JOIN dim_date d ON f.date_fk = d.date_id
LEFT JOIN dim_location z ON f.pu_location_fk = z.location_id
LEFT JOIN dim_payment_type p ON f.payment_type_fk = p.payment_type_id
GROUP BY ALL
"""


def query_warehouse_job(spark, tables_dir, sql: str = WAREHOUSE_QUESTION, at=staging.DEFAULT_AT):
    """The answer to ``sql`` over the nine stored models; by default takings by quarter, borough and payment type."""
    from cabflow.plans.warehouse import build_models
    from cabflow.sources.tables import query_tables
    root = S.run_dir(spark, "warehouse")
    build_models(spark, raw_table(spark, tables_dir), root, at)
    return query_tables(spark, root, sql)


def catalog_warehouse_job(spark, tables_dir, at=staging.DEFAULT_AT):
    """Every column of the nine stored models with its type, gaps, distinct values and range; stored beside them."""
    from cabflow.plans.catalog import catalog
    from cabflow.plans.warehouse import build_models
    from cabflow.sources.tables import materialize
    root = S.run_dir(spark, "warehouse")
    return materialize(catalog(build_models(spark, raw_table(spark, tables_dir), root, at).tables), root, "audit", "column_catalog")


# --- planning ------------------------------------------------------------------

def busy_taxis_job(spark, tables_dir):
    """Taxis occupied at once in every hour, over all deliveries."""
    from cabflow.plans.fleet import busy_taxis
    return busy_taxis(staging.clean_trips(current_raw(spark, tables_dir)))


def audit_fares_job(spark, tables_dir, k: float = 3):
    """Trips whose fare doesn't fit the tariff of their rate code, over all deliveries."""
    from cabflow.plans.fleet import unusual_fares
    return unusual_fares(staging.clean_trips(current_raw(spark, tables_dir)), k)


def demand_forecast_job(spark, tables_dir, weeks: int = 4):
    from cabflow.plans.forecast import seasonal_demand_forecast
    return seasonal_demand_forecast(staged(spark, tables_dir), weeks)
