"""Loading landing files into the raw table.

The raw table is a Parquet folder partitioned by pickup year-month.  A load:

1. conforms the files' rows to raw names and types and reports columns that
   are new or whose type conflicts with the table (the table's type wins);
2. counts the repeats of a business key within each file, of which the first
   row wins;
3. reads only the table months the batch touches (the key contains the
   pickup time, so a batch row can only match rows of its own month) and
   folds all files into them in one pass (:mod:`cabflow.operators.merge`);
4. writes the merged months with dynamic partition overwrite, which replaces
   them once all are complete, and appends the audit rows, computed from what
   was written.  A failure raises; one before the months are replaced leaves
   the table as it was.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.columns import ntz_lit, year_month_text
from cabflow.operators.merge import (
    audit_by_file,
    fold_upsert,
    month_statistics,
    load_plan,
    prepare_batches,
    with_plan,
    with_second,
)
from cabflow.operators.spreading import spread, tasks_for
from cabflow.sources.landing import FILE_ROW, SOURCE_FILE, conform_landing_rows, manifest_columns, widened_type
from cabflow.sources.raw import (
    AUDIT_KEY,
    BIRTH,
    BUSINESS_KEY,
    INGESTION_TS,
    PICKUP,
    PICKUP_MONTH_PARTITION,
    RAW_SCHEMA,
    SECOND,
    pickup_month_partition,
    with_wall_clock_times,
)

DEFAULT_AT = dt.datetime(2026, 6, 1)
SCHEMA_SIDECAR = "_cabflow_schema.json"


@dataclass
class LoadReport:
    files: int = 0
    months: list[str] = field(default_factory=list)
    added_columns: list[tuple[str, str, str]] = field(default_factory=list)
    type_conflicts: list[tuple[str, str, str, str]] = field(default_factory=list)
    removed_by_file: dict[str, int] = field(default_factory=dict)


# --- the table folder --------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def read_table_schema(spark: SparkSession, table: str) -> list[tuple[str, str]] | None:
    """The raw table's columns and types, kept beside its data."""
    p, fs = _fs(spark, f"{table}/{SCHEMA_SIDECAR}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return [tuple(x) for x in json.loads(text)]


def write_table_schema(spark: SparkSession, table: str, schema: list[tuple[str, str]]) -> None:
    p, fs = _fs(spark, f"{table}/{SCHEMA_SIDECAR}")
    out = fs.create(p, True)
    out.write(bytearray(json.dumps(schema).encode()))
    out.close()


def read_raw_table(spark: SparkSession, table: str, months: list[str | None] | None = None,
                   more: list[tuple[str, str]] | None = None) -> DataFrame:
    """Read the partitioned raw table with its recorded schema.

    Files written before a column was added read it as NULL.  ``months``
    restricts the scan to those partitions (NULL for rows without pickup).
    ``more`` names columns of the files that the schema leaves out.
    """
    schema = read_table_schema(spark, table) + (more or [])
    ddl = ", ".join(f"`{c}` {t}" for c, t in schema) + f", `{PICKUP_MONTH_PARTITION}` string"
    df = spark.read.schema(ddl).parquet(table)
    if months is not None:
        named = [m for m in months if m is not None]
        cond = F.col(PICKUP_MONTH_PARTITION).isin(named) if named else F.lit(False)
        if any(m is None for m in months):
            cond = cond | F.col(PICKUP_MONTH_PARTITION).isNull()
        df = df.where(cond)
    return df.drop(PICKUP_MONTH_PARTITION)


def stats_path(table: str) -> str:
    """Per-month statistics kept beside the raw table for load audits."""
    return f"{table}__month_stats"


def _write_month_stats(df: DataFrame, table: str, overwrite: str = "dynamic") -> None:
    """``df`` comes from :func:`cabflow.operators.merge.with_second`."""
    month_statistics(pickup_month_partition(df), PICKUP_MONTH_PARTITION).write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite).partitionBy(PICKUP_MONTH_PARTITION).parquet(stats_path(table))


def _stored_with_second(spark: SparkSession, table: str, months: list[str | None]) -> DataFrame:
    return with_second(read_raw_table(spark, table, months).select(*AUDIT_KEY, "TRIP_DISTANCE", F.lit(0).alias(BIRTH)))


def create_raw_table(spark: SparkSession, table: str, rows: DataFrame, in_ranges: bool = False) -> None:
    """Create the raw table from rows already in raw form (times as timestamps).

    A table that is there already is replaced in full, with all its months.
    ``in_ranges`` tells that the rows lie in ranges of pickup time, as
    :func:`cabflow.operators.merge.fold_upsert` leaves them.
    """
    rows = with_wall_clock_times(rows).drop(BIRTH, SECOND)
    ranges = rows if in_ranges else rows.repartitionByRange(tasks_for(rows), PICKUP)
    # An audit key lies within a range, so the statistics need no shuffle of their own.
    pickup_month_partition(with_second(ranges.withColumn(BIRTH, F.lit(0)))).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy(PICKUP_MONTH_PARTITION).parquet(table)
    write_table_schema(spark, table, [(c, t) for c, t in rows.dtypes])
    _write_month_stats(read_raw_table(spark, table, more=[(BIRTH, "int"), (SECOND, "boolean")]), table, "static")


def publish_months(spark: SparkSession, table: str, rows: DataFrame, months: list[str | None]) -> None:
    """Replace these months of the raw table, and their statistics, with ``rows`` from a fold; months without rows become empty."""
    pickup_month_partition(rows).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(PICKUP_MONTH_PARTITION).parquet(table)
    left = {r[0] for r in rows.select(year_month_text(PICKUP)).distinct().collect()}
    for month in set(months) - left:
        # A dynamic overwrite leaves a month alone that has no row, so it gets a file without rows.
        for path, kind in ((table, rows), (stats_path(table), spark.read.parquet(stats_path(table)).drop(PICKUP_MONTH_PARTITION))):
            name = "__HIVE_DEFAULT_PARTITION__" if month is None else month
            spark.createDataFrame([], kind.schema).write.mode("overwrite").parquet(f"{path}/{PICKUP_MONTH_PARTITION}={name}")
    _write_month_stats(_stored_with_second(spark, table, months), table)


# --- schema evolution --------------------------------------------------------

def evolve_schema(table_schema: list[tuple[str, str]], files: list[tuple[str, list[tuple[str, str]]]]):
    """Walk files in order; add columns not yet present, report type conflicts.

    ``files`` pairs each file name with its (upper-case column, raw type)
    list.  Existing columns keep type and position.  Returns the new schema,
    the added columns as (column, type, file) and the conflicts as
    (file, column, table type, file type).
    """
    schema = list(table_schema)
    types = dict(schema)
    added, conflicts = [], []
    for name, cols in files:
        for c, t in cols:
            if c not in types:
                schema.append((c, t))
                types[c] = t
                added.append((c, t, name))
            elif types[c] != t:
                conflicts.append((name, c, types[c], t))
    return schema, added, conflicts


def file_schemas(row_types: dict[str, str], carried: DataFrame) -> list[tuple[str, list[tuple[str, str]]]]:
    """Per file (name order), its carried columns with their widened types.

    A file's own types come from the manifest when it records them, else
    from ``row_types``.  Reads only the manifest (one row per file).
    """
    out = []
    for r in carried.select("FILE_NAME", "COLUMNS", "TYPES").orderBy("FILE_NAME").collect():
        own = r["TYPES"] or [row_types.get(c.upper(), "string") for c in r["COLUMNS"]]
        out.append((r["FILE_NAME"], [(c.upper(), t) for c, t in zip(r["COLUMNS"], own)]))
    return out


def evolved_columns(spark: SparkSession, table_schema: list[tuple[str, str]], rows: DataFrame,
                    manifest: DataFrame) -> DataFrame:
    """The table's columns after all files: column_name, data_type, added_by.

    The file that first carries a column is found with a grouped minimum
    over the manifest's exploded column lists.
    """
    m = manifest_columns(manifest)
    first = m.select("FILE_NAME", F.explode("COLUMNS").alias("c")).groupBy(
        F.upper("c").alias("column_name")).agg(F.min("FILE_NAME").alias("added_by"))
    existing = spark.createDataFrame(
        [(c, t, i) for i, (c, t) in enumerate(table_schema)], "column_name string, data_type string, pos int")
    types = spark.createDataFrame([(c, t) for c, t in rows.dtypes], "column_name string, data_type string")
    new = (first.join(existing.select("column_name"), "column_name", "left_anti")
           .join(types, "column_name", "left")
           .select("column_name", F.coalesce("data_type", F.lit("string")).alias("data_type"), "added_by"))
    old = existing.select("column_name", "data_type", F.lit(None).cast("string").alias("added_by"))
    return old.unionByName(new)


# --- loading -----------------------------------------------------------------

def load_files(spark: SparkSession, table: str, rows: DataFrame, manifest: DataFrame, *,
               order: list[str] | None = None, load_ts: Column | None = None, null_safe: bool = False,
               audit_table: str | None = None, audit_mode: str = "append", log_batch: str | None = None,
               files_before: int = 0) -> LoadReport:
    """Load landing rows of the manifest's files into the raw table at ``table``.

    ``rows`` are landing rows (any case, ``source_file`` and ``file_row``
    included); ``manifest`` has FILE_NAME, YEAR_MONTH, VERSION, ARRIVED_AT and
    COLUMNS.  Files load in ``order`` (default: file name).  Inserted rows
    get ``load_ts`` (default: the file's arrival) as INGESTION_TS.
    Every file of the manifest is loaded and audited, also one without rows.
    ``audit_mode`` 'overwrite' lets a caller that replays a batch replace its audit.

    If ``log_batch`` is given, the deduplicated rows are stored there, numbered
    on from ``files_before``, as one part of a load log.
    """
    report = LoadReport()
    row_types = {f.name.upper(): widened_type(f.dataType) for f in rows.schema.fields}
    conformed = conform_landing_rows(rows)
    m = manifest_columns(manifest)
    plan = load_plan(m, order or ["FILE_NAME"], load_ts).withColumn("_SEQ", F.col("_SEQ") + files_before)
    plan = plan.cache()
    loaded = file_schemas(row_types, m.join(plan.select("FILE_NAME"), "FILE_NAME", "left_semi"))
    report.files = len(loaded)
    if report.files == 0:
        plan.unpersist()
        return report

    schema = read_table_schema(spark, table)
    new_schema, added, conflicts = evolve_schema(schema, loaded)
    report.added_columns, report.type_conflicts = added, conflicts
    for f, c, tt, ft in conflicts:
        print(f"type conflict: {f} carries {c} as {ft}; the table keeps {tt}")

    try:
        batches = with_plan(conformed, plan)
        kept_rows = spread(batches.select(SOURCE_FILE, *BUSINESS_KEY), *BUSINESS_KEY).distinct()
        if log_batch:
            prepared = prepare_batches(conformed, plan)
            prepared.write.mode("overwrite").parquet(log_batch)
            batches = kept_rows = spark.read.schema(prepared.schema).parquet(log_batch)
        kept, months = Counter(), set()
        for r in kept_rows.groupBy(SOURCE_FILE, year_month_text(PICKUP).alias("month")).count().collect():
            kept[r[SOURCE_FILE]] += r["count"]
            months.add(r["month"])
        delivered = conformed.groupBy(SOURCE_FILE).count().collect()
        report.removed_by_file = {r[SOURCE_FILE]: r["count"] - kept[r[SOURCE_FILE]] for r in delivered if r[SOURCE_FILE] in kept}
        report.months = sorted(m_ for m_ in months if m_ is not None) + ([None] if None in months else [])
        target = read_raw_table(spark, table, report.months)
        for c, t in new_schema:
            if c not in target.columns:
                target = target.withColumn(c, F.lit(None).cast(t))
        batch_cols = [c for c, _ in new_schema if c != INGESTION_TS]
        batches = batches.select(
            *[(F.col(c) if c in batches.columns else F.lit(None)).cast(dict(new_schema)[c]).alias(c) for c in batch_cols],
            SOURCE_FILE, FILE_ROW, "_SEQ", "_LOAD_TS", "_CARRIES")
        folded = fold_upsert(target.select(*[c for c, _ in new_schema]), batches, BUSINESS_KEY, null_safe, plan)
        # The months are replaced once all of them are written, so they can be read until then.
        pickup_month_partition(with_second(folded)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(PICKUP_MONTH_PARTITION).parquet(table)
        write_table_schema(spark, table, new_schema)
        merged = read_raw_table(spark, table, report.months, [(BIRTH, "int"), (SECOND, "boolean")])
        if audit_table:
            audit_by_file(merged, plan, baseline=_untouched_baseline(spark, table, report.months)).select(
                "FILE_NAME", "timestamp", "total_rows", "duplicate_groups", "buffer_rows",
                "min_distance", "max_distance", "avg_distance",
            ).write.mode(audit_mode).parquet(audit_table)
        _write_month_stats(merged, table)
    except Exception as e:
        raise RuntimeError(f"loading {report.files} file(s) into {table} failed; the table is unchanged "
                           "unless the error came after its months were written") from e
    finally:
        plan.unpersist()
    return report


def _untouched_baseline(spark: SparkSession, table: str, months: list) -> DataFrame | None:
    """Audit figures of the months a load does not touch, from the month statistics."""
    if not path_exists(spark, stats_path(table)):
        return None
    stats = spark.read.parquet(stats_path(table))
    named = [m for m in months if m is not None]
    touched = F.col(PICKUP_MONTH_PARTITION).isin(named) if named else F.lit(False)
    if None in months:
        touched = touched | F.col(PICKUP_MONTH_PARTITION).isNull()
    return stats.where(~F.coalesce(touched, F.lit(False))).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("dn"), F.lit(0)).alias("dn"),
        F.sum("dsum").alias("dsum"), F.min("dmin").alias("dmin"), F.max("dmax").alias("dmax"),
        F.coalesce(F.sum("dups"), F.lit(0)).alias("dups"))


# --- queries over the landing area -------------------------------------------

def dedupe_landing(rows: DataFrame) -> DataFrame:
    """Kept rows per file, identified by source_file and file_row."""
    from cabflow.operators.dedupe import keep_first
    conformed = conform_landing_rows(rows)
    kept = keep_first(conformed, BUSINESS_KEY, [SOURCE_FILE], FILE_ROW)
    return kept.select(F.col(SOURCE_FILE).alias("source_file"), F.col(FILE_ROW).alias("file_row"))


def missing_months(manifest: DataFrame, as_of=dt.datetime(2025, 6, 15), start: str = "2024-01") -> DataFrame:
    """Expected months (from ``start``) with no file arrived by ``as_of``.

    The range ends at the month before ``as_of``'s month, or at that month
    itself from its 28th day on.
    """
    m = manifest_columns(manifest)
    asof = ntz_lit(as_of)
    last = F.when(F.dayofmonth(asof) >= 28, F.trunc(F.to_date(asof), "month")).otherwise(
        F.add_months(F.trunc(F.to_date(asof), "month"), -1))
    first = F.to_date(F.lit(start + "-01"))
    expected = m.sparkSession.range(1).select(
        F.explode(F.sequence(F.least(first, last), last, F.expr("INTERVAL 1 MONTH"))).alias("d")
    ).where(F.col("d").between(first, last)).select(F.date_format("d", "yyyy-MM").alias("year_month"))
    present = m.where(F.col("ARRIVED_AT") <= asof).select(F.col("YEAR_MONTH").alias("year_month"))
    return expected.join(present, "year_month", "left_anti")


def late_arrivals(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per file: rows, rows from earlier months, later months and without pickup.

    Rows are counted per file first (a partial aggregate), then joined to
    the manifest, so files without rows still appear with zeros.
    """
    have = {c.upper(): c for c in rows.columns}
    ym = year_month_text(F.col(have[PICKUP]))
    m = manifest_columns(manifest)
    m_ym = m.select(F.col("FILE_NAME").alias("_F"), F.col("YEAR_MONTH").alias("_YM"))
    r = rows.select(F.col(have[SOURCE_FILE]).alias("_F"), ym.alias("_P"))
    counted = r.join(m_ym, "_F", "inner").groupBy("_F").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_P") < F.col("_YM")).alias("earlier_rows"),
        F.count_if(F.col("_P") > F.col("_YM")).alias("later_rows"),
        F.count_if(F.col("_P").isNull()).alias("null_pickup_rows"),
    )
    out = m_ym.join(counted, "_F", "left")
    return out.select(
        F.col("_F").alias("file_name"),
        F.col("_YM").alias("year_month"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("total_rows", "earlier_rows", "later_rows", "null_pickup_rows")],
    )


def reissue_changes(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """For each second delivery, trips unchanged, changed, removed and added.

    Both deliveries are deduplicated, then matched on the business key
    NULL-safe with one full outer join keyed by (first file, key).
    """
    from cabflow.operators.dedupe import keep_first
    m = manifest_columns(manifest)
    v2 = m.where(F.col("VERSION") == 2).select(
        F.col("FILE_NAME").alias("V2"), F.regexp_replace("FILE_NAME", "_v2", "_v1").alias("V1"), "YEAR_MONTH")
    kept = keep_first(conform_landing_rows(rows), BUSINESS_KEY, [SOURCE_FILE], FILE_ROW)
    values = [c for c, _ in RAW_SCHEMA if c not in BUSINESS_KEY]
    pairs = v2
    old = kept.join(pairs.select(F.col("V1").alias(SOURCE_FILE), "V2"), SOURCE_FILE).select(
        "V2", *BUSINESS_KEY, F.struct(*values).alias("_OLD"))
    new = kept.join(pairs.select(F.col("V2").alias(SOURCE_FILE)), SOURCE_FILE).select(
        F.col(SOURCE_FILE).alias("V2"), *BUSINESS_KEY, F.struct(*values).alias("_NEW"))
    cond = [old["V2"] == new["V2"]] + [old[k].eqNullSafe(new[k]) for k in BUSINESS_KEY]
    j = old.join(new, cond, "full_outer").select(
        F.coalesce(old["V2"], new["V2"]).alias("V2"),
        old["_OLD"].isNotNull().alias("_o"),
        new["_NEW"].isNotNull().alias("_n"),
        old["_OLD"].eqNullSafe(new["_NEW"]).alias("_same"),
    )
    counts = j.groupBy("V2").agg(
        F.count_if(F.col("_o") & F.col("_n") & F.col("_same")).alias("unchanged_rows"),
        F.count_if(F.col("_o") & F.col("_n") & ~F.col("_same")).alias("changed_rows"),
        F.count_if(F.col("_o") & ~F.col("_n")).alias("removed_rows"),
        F.count_if(~F.col("_o") & F.col("_n")).alias("added_rows"),
    )
    return v2.join(counts, "V2", "left").select(
        F.col("V2").alias("file_name"), F.col("YEAR_MONTH").alias("year_month"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("unchanged_rows", "changed_rows", "removed_rows", "added_rows")])


def landing_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Manifest of a landing folder: name, month and version from the file
    name, arrival from the modification time and the columns each file has."""
    from cabflow.sources.landing import _list_parquet_files
    files = _list_parquet_files(spark, landing_dir)
    fields = {p: spark.read.parquet(p).schema.fields for p, _ in files}
    rows = [(p.rsplit("/", 1)[-1], dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None),
             [f.name for f in fields[p]], [widened_type(f.dataType) for f in fields[p]]) for p, ms in files]
    m = spark.createDataFrame(rows, "FILE_NAME string, ARRIVED_AT timestamp_ntz, COLUMNS array<string>, "
                                    "TYPES array<string>")
    return m.select(
        "FILE_NAME",
        F.regexp_extract("FILE_NAME", r"(\d{4}-\d{2})", 1).alias("YEAR_MONTH"),
        F.coalesce(F.regexp_extract("FILE_NAME", r"_v(\d+)\.", 1).cast("int"), F.lit(1)).alias("VERSION"),
        "ARRIVED_AT",
        "COLUMNS",
        "TYPES",
    )


def ingest_dir(spark: SparkSession, landing_dir: str, table: str, at=None, null_safe: bool = False,
               audit_table: str | None = None) -> LoadReport:
    """Load every ``*.parquet`` file of a landing folder into the raw table, in file-name order.

    Each file is read with its own schema.  Inserted rows are stamped with
    ``at`` (default: now, UTC).  The table must exist (see
    :func:`create_raw_table`).
    """
    from cabflow.sources.landing import read_landing_dir
    rows, _ = read_landing_dir(spark, landing_dir)
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return load_files(spark, table, rows, landing_manifest(spark, landing_dir), order=["FILE_NAME"],
                      load_ts=ntz_lit(at), null_safe=null_safe, audit_table=audit_table)
