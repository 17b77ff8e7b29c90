"""Hand-built cases for staging rules, dimensions, checks and history.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.operators import checks as C
from cabflow.operators.quantiles import exact_quantile
from cabflow.plans import quality, staging, star
from cabflow.plans.ingest import missing_months
from cabflow.sources.raw import RAW_SCHEMA
from tests.conftest import tables

D = dt.datetime
BASE = {
    "VENDORID": 1, "TPEP_PICKUP_DATETIME": D(2024, 1, 7, 10, 0, 0), "TPEP_DROPOFF_DATETIME": D(2024, 1, 7, 10, 15, 0),
    "PASSENGER_COUNT": 1, "TRIP_DISTANCE": 2.5, "RATECODEID": 1, "STORE_AND_FWD_FLAG": "N", "PULOCATIONID": 69,
    "DOLOCATIONID": 70, "PAYMENT_TYPE": 1, "FARE_AMOUNT": 10.0, "EXTRA": 0.0, "MTA_TAX": 0.5, "TIP_AMOUNT": 2.0,
    "TOLLS_AMOUNT": 0.0, "IMPROVEMENT_SURCHARGE": 1.0, "TOTAL_AMOUNT": 15.0, "CONGESTION_SURCHARGE": 2.5,
    "AIRPORT_FEE": 0.0, "CBD_CONGESTION_FEE": None,
}
SCHEMA = ", ".join(f"{c} {t}" for c, t in RAW_SCHEMA) + ", INGESTION_TS timestamp_ntz, case_id int"


def _row(case, **change):
    r = dict(BASE, INGESTION_TS=None, case_id=case)
    r.update(change)
    return tuple(r[c] for c, _ in RAW_SCHEMA) + (r["INGESTION_TS"], r["case_id"])


def _p(y, mo, d, h, mi, s):
    return D(y, mo, d, h, mi, s)


CASES = [
    (1, {}, True, 15, 20.0),
    (2, {"TPEP_PICKUP_DATETIME": _p(2024, 1, 7, 10, 0, 59), "TPEP_DROPOFF_DATETIME": _p(2024, 1, 7, 10, 1, 1)}, True, 1, 20.0),
    (3, {"TPEP_PICKUP_DATETIME": _p(2024, 1, 7, 10, 0, 1), "TPEP_DROPOFF_DATETIME": _p(2024, 1, 7, 10, 0, 59)}, False, None, None),
    (4, {"TPEP_DROPOFF_DATETIME": _p(2024, 1, 8, 10, 0, 59)}, True, 1440, 20.0),
    (5, {"TPEP_DROPOFF_DATETIME": _p(2024, 1, 8, 10, 1, 0)}, False, None, None),
    (6, {"TPEP_DROPOFF_DATETIME": _p(2024, 1, 7, 10, 0, 0)}, False, None, None),
    (7, {"TRIP_DISTANCE": 0.1}, True, 15, 20.0),
    (8, {"TRIP_DISTANCE": 100.0}, True, 15, 20.0),
    (9, {"TRIP_DISTANCE": 0.09}, False, None, None),
    (10, {"TRIP_DISTANCE": 100.01}, False, None, None),
    (11, {"TOTAL_AMOUNT": 0.0}, True, 15, 20.0),
    (12, {"TOTAL_AMOUNT": -0.01}, False, None, None),
    (13, {"FARE_AMOUNT": 0.0}, True, 15, None),
    (14, {"FARE_AMOUNT": -10.0}, True, 15, -20.0),
    (15, {"PASSENGER_COUNT": None}, False, None, None),
    (16, {"PASSENGER_COUNT": 0}, False, None, None),
    (17, {"PASSENGER_COUNT": 7}, False, None, None),
    (18, {"PULOCATIONID": None}, False, None, None),
    (19, {"DOLOCATIONID": None}, False, None, None),
    (20, {"VENDORID": None}, True, 15, 20.0),
    (21, {"TPEP_PICKUP_DATETIME": _p(2023, 12, 31, 23, 59, 59), "TPEP_DROPOFF_DATETIME": _p(2024, 1, 1, 0, 10, 0)}, False, None, None),
    (22, {"TPEP_PICKUP_DATETIME": _p(2025, 11, 30, 23, 59, 59), "TPEP_DROPOFF_DATETIME": _p(2025, 12, 1, 0, 10, 0)}, True, 11, 20.0),
    (23, {"TPEP_PICKUP_DATETIME": _p(2025, 12, 1, 0, 0, 0), "TPEP_DROPOFF_DATETIME": _p(2025, 12, 1, 0, 10, 0)}, False, None, None),
    (24, {"TPEP_PICKUP_DATETIME": _p(2024, 3, 10, 1, 50, 30), "TPEP_DROPOFF_DATETIME": _p(2024, 3, 10, 2, 30, 10)}, True, 40, 20.0),
]


@pytest.fixture(scope="module")
def boundary_raw(spark):
    return spark.createDataFrame([_row(c, **ch) for c, ch, *_ in CASES], SCHEMA)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_staging_boundary_rows(spark, boundary_raw, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        raw = boundary_raw
        assert staging.clean_trips(raw.drop("case_id")).count() == sum(1 for c in CASES if c[2])
        for case, _, keep, dur, pct in CASES:
            one = staging.clean_trips(raw.where(F.col("case_id") == case).drop("case_id")).collect()
            assert (len(one) == 1) == keep, f"case {case}"
            if keep:
                assert (one[0].trip_duration_min, one[0].tip_pct) == (dur, pct), f"case {case}"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_quarantine_and_staging_partition_the_rows(spark, boundary_raw):
    raw = boundary_raw.drop("case_id")
    q = staging.quarantine_invalid_trips(raw)
    assert q.count() + staging.clean_trips(raw).count() == raw.count()
    reasons = {tuple(r.failed_rules) for r in q.collect()}
    assert ("passengers_range",) in reasons and ("date_window",) in reasons


def test_boroughs_and_calendar(spark):
    zones = spark.createDataFrame([(z, z) for z in [0, 69, 70, 133, 134, 199, 200, 235, 236, 263, 264]],
                                  "pu_location_id int, do_location_id int")
    got = {r.location_id: r.borough for r in star.dim_location(zones).collect()}
    assert [got[z] for z in [69, 70, 133, 134, 199, 200, 235, 236, 263]] == [
        "Manhattan", "Brooklyn", "Brooklyn", "Queens", "Queens", "Bronx", "Bronx", "Staten Island", "Staten Island"]
    assert got[0] == got[264] == "Unknown"
    dates = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 12, 30),)], "trip_date date")
    d = {r.date_id: r for r in star.dim_date(dates).collect()}
    jan7 = d[dt.date(2024, 1, 7)]
    assert (jan7.day_of_week, jan7.day_name, jan7.month_name, jan7.is_weekend) == (0, "Sun", "Jan", True)
    dec30 = d[dt.date(2024, 12, 30)]
    assert (dec30.year, dec30.week_of_year) == (2024, 1)


def _checks_row(spark, df, check):
    return C.run_table_checks(df, "t", [check]).first()


def test_ratio_quantile_and_row_count_checks(spark):
    def codes(n99):
        return spark.createDataFrame([(99 if i < n99 else 1,) for i in range(100)], "ratecode_id int")

    ratio = C.ratio("ratecode_id", "ratecode_id = 99", 0.02)
    assert _checks_row(spark, codes(2), ratio).status == "pass"
    assert _checks_row(spark, codes(3), ratio).status == "warn"
    vals = spark.createDataFrame([(1.0,), (2.0,), (100.0,)], "trip_distance double")
    assert exact_quantile(vals, "trip_distance", 0.99) == pytest.approx(98.04)
    empty = spark.createDataFrame([], "trip_distance double")
    rows = C.run_table_checks(empty, "t", [C.not_null("trip_distance"), C.row_count(1, 10)]).collect()
    assert [r.status for r in rows] == ["pass", "error"]


def test_exact_quantile_matches_spark_percentile(spark):
    df = spark.range(0, 250_000).select(((F.col("id") * 7919) % 100_003 / 7.0).alias("v"))
    expected = df.agg(F.percentile("v", 0.99)).first()[0]
    assert exact_quantile(df, "v", 0.99) == pytest.approx(expected)


def test_freshness_grades(spark):
    as_of = D(2024, 10, 1)
    for days, status in [(34, "pass"), (36, "warn"), (61, "error")]:
        raw = spark.createDataFrame([(as_of - dt.timedelta(days=days),)], "INGESTION_TS timestamp_ntz")
        assert quality.freshness(raw, as_of).first().status == status


def test_missing_months_window(spark):
    manifest = spark.createDataFrame([], "file_name string, year_month string, version int, "
                                         "arrived_at timestamp_ntz, columns array<string>")
    assert missing_months(manifest, D(2025, 1, 27)).count() == 12
    assert missing_months(manifest, D(2025, 1, 28)).count() == 13


def test_inline_star_view_equals_joined_star_view(spark):
    from cabflow.plans import jobs
    stg = jobs.staged(spark, tables("sf0.01"))
    joined = star.star_view(star.fact_trips(stg), star.dim_date(stg), star.dim_location(stg),
                            star.dim_payment_type(spark), star.dim_rate_code(spark))
    inline = star.star_view_of_staging(stg)
    assert joined.columns == inline.columns
    assert joined.exceptAll(inline).count() == 0 and inline.exceptAll(joined).count() == 0


def test_demand_forecast_is_the_mean_of_the_last_weeks(spark):
    from cabflow.plans.forecast import seasonal_demand_forecast
    # Made-up trips: zone 5 at 08:00 on the last four Mondays, 1 to 4 trips.
    last = dt.date(2024, 3, 25)
    rows = []
    for w, n in enumerate([1, 2, 3, 4]):
        day = last - dt.timedelta(days=7 * w)
        rows += [(5, day, 8)] * n
    rows += [(5, last - dt.timedelta(days=35), 8)] * 50
    stg = spark.createDataFrame(rows, "pu_location_id int, trip_date date, pickup_hour int")
    got = seasonal_demand_forecast(stg, 4).collect()
    assert len(got) == 1
    assert (got[0].pickup_zone, got[0].day_of_week, got[0].pickup_hour, got[0].forecast_trips) == (5, 1, 8, 2.5)
    assert got[0].week_starting == "2024-04-01"


def test_load_report_counts_repeats_and_new_columns(spark):
    from cabflow.plans import jobs
    folder = tables("sf0.001")
    _, _, report = jobs.load_into_new_table(spark, folder, name="report-test")
    rows = spark.read.parquet(f"{folder}/trip_files.parquet")
    kept = jobs.dedupe_landing_files_job(spark, folder)
    assert sum(report.removed_by_file.values()) == rows.count() - kept.count()
    assert report.files == 29 and [c for c, _, _ in report.added_columns] == ["CBD_CONGESTION_FEE"]
    assert report.added_columns[0][2] == "trips_2025-01_p000_v1.parquet" and report.type_conflicts == []


def _landing_folder(spark, tmp_path, files):
    """Write made-up landing files: name -> DataFrame with landing column names."""
    landing = tmp_path / "landing"
    landing.mkdir(exist_ok=True)
    for name, df in files.items():
        out = tmp_path / ("w-" + name)
        df.coalesce(1).write.parquet(str(out))
        part = next(p for p in out.iterdir() if p.name.endswith(".parquet"))
        part.rename(landing / name)
    return str(landing)


def _landing_rows(spark, **change):
    base = spark.createDataFrame([_row(1, **change)], SCHEMA).drop("case_id", "INGESTION_TS", "CBD_CONGESTION_FEE")
    return base.toDF(*[c.lower() for c in base.columns])


@pytest.mark.parametrize("null_safe", [False, True])
def test_reloading_files_changes_only_null_key_rows(spark, tmp_path, null_safe):
    from cabflow.plans.ingest import create_raw_table, ingest_dir, read_raw_table
    keyed = _landing_rows(spark)
    loose = _landing_rows(spark, PASSENGER_COUNT=None)
    landing = _landing_folder(spark, tmp_path, {"trips_2024-01_p000_v1.parquet": keyed.unionByName(loose)})
    table = str(tmp_path / "raw")
    create_raw_table(spark, table, spark.createDataFrame([], SCHEMA).drop("case_id"))
    ingest_dir(spark, landing, table, at=D(2026, 1, 1), null_safe=null_safe)
    first = read_raw_table(spark, table).count()
    ingest_dir(spark, landing, table, at=D(2026, 1, 2), null_safe=null_safe)
    second = read_raw_table(spark, table)
    assert first == 2
    if null_safe:
        assert second.count() == 2
    else:
        assert second.count() == 3
        assert second.where(F.col("PASSENGER_COUNT").isNull()).count() == 2


def test_type_conflict_is_reported_and_table_type_kept(spark, tmp_path):
    from cabflow.plans.ingest import create_raw_table, ingest_dir, read_raw_table
    rows = _landing_rows(spark).withColumn("passenger_count", F.lit(1.0))
    landing = _landing_folder(spark, tmp_path, {"trips_2024-01_p000_v1.parquet": rows})
    table = str(tmp_path / "raw")
    create_raw_table(spark, table, spark.createDataFrame([], SCHEMA).drop("case_id"))
    report = ingest_dir(spark, landing, table, at=D(2026, 1, 1))
    assert report.type_conflicts == [("trips_2024-01_p000_v1.parquet", "PASSENGER_COUNT", "bigint", "double")]
    out = read_raw_table(spark, table)
    assert dict(out.dtypes)["PASSENGER_COUNT"] == "bigint" and out.first().PASSENGER_COUNT == 1


def test_nanosecond_times_fail_clearly(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from cabflow.sources.landing import read_landing_dir
    landing = tmp_path / "landing"
    landing.mkdir()
    t = pa.table({"tpep_pickup_datetime": pa.array([0], type=pa.timestamp("ns")), "VendorID": [1]})
    pq.write_table(t, landing / "trips_2024-01_p000_v1.parquet")
    with pytest.raises(ValueError, match="nanosecond"):
        rows, _ = read_landing_dir(spark, str(landing))
        rows.collect()
