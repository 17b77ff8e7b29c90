"""Landing files: monthly trip deliveries and their manifest.

A landing row carries the file it came from (``SOURCE_FILE``) and its
0-based position in that file (``FILE_ROW``).  Rows come either from a
folder of Parquet files (:func:`read_landing_dir`) or from a table that
already holds every delivered row with those two columns.  The manifest
gives, per file, the month it is for, its version, when it arrived and the
columns it carried as spelled in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.sources.raw import RAW_SCHEMA

SOURCE_FILE = "SOURCE_FILE"
FILE_ROW = "FILE_ROW"


def widened_type(dt: T.DataType) -> str:
    """The raw type a landing column is widened to."""
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "bigint"
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "double"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "timestamp_ntz"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "string"


def conform_types(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Upper-case names and widen every column to a raw type; NaN becomes NULL.

    Columns named in ``keep`` pass through unchanged.
    """
    cols = []
    for f in df.schema.fields:
        if f.name in keep:
            cols.append(F.col(f.name))
            continue
        target = widened_type(f.dataType)
        c = F.col(f.name)
        if target == "double":
            c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        else:
            # Zoned instants become wall clock in the session zone, which
            # jobs set to UTC.
            c = c.cast(target)
        cols.append(c.alias(f.name.upper()))
    return df.select(*cols)


def conform_landing_rows(rows: DataFrame) -> DataFrame:
    """Landing rows with one conformed schema.

    ``SOURCE_FILE`` and ``FILE_ROW`` first, then the raw columns in raw order
    (absent ones NULL), each widened to its raw type; further columns a file
    may bring follow, widened the same way.  No row is dropped.
    """
    have = {c.upper(): c for c in rows.columns}
    renamed = rows.select(
        F.col(have[SOURCE_FILE]).cast("string").alias(SOURCE_FILE),
        F.col(have[FILE_ROW]).cast("bigint").alias(FILE_ROW),
        *[F.col(c) for c in rows.columns if c.upper() not in (SOURCE_FILE, FILE_ROW)],
    )
    conformed = conform_types(renamed, keep=(SOURCE_FILE, FILE_ROW))
    present = set(conformed.columns)
    out = [F.col(SOURCE_FILE), F.col(FILE_ROW)]
    for name, typ in RAW_SCHEMA:
        out.append((F.col(name) if name in present else F.lit(None)).cast(typ).alias(name))
    raw_names = {n for n, _ in RAW_SCHEMA} | {SOURCE_FILE, FILE_ROW}
    out += [F.col(c) for c in conformed.columns if c not in raw_names]
    return conformed.select(*out)


def _list_parquet_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, modification time in ms) of the ``*.parquet`` files directly in ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        raise FileNotFoundError(f"landing folder {path} does not exist")
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and name.endswith(".parquet") and not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), st.getModificationTime()))
    return sorted(out)


def _read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    try:
        df = spark.read.parquet(*paths)
    except Exception as e:  # re-raised with the cause attached
        if "NANOS" in str(e).upper():
            raise ValueError(
                f"landing files {paths} hold nanosecond timestamps; re-export them with "
                "microsecond precision before loading"
            ) from e
        raise
    return df.select(
        *df.columns,
        F.col("_metadata.file_name").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(FILE_ROW),
    )


def read_landing_files(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Read landing files, each with its own schema; return (rows, carried columns).

    Files are grouped by schema and each group is read in one scan, so a
    file's spelling of names and its numeric types never clash with
    another's.  ``carried`` has one row per file: FILE_NAME, COLUMNS.
    """
    groups: dict[str, list[str]] = {}
    schemas: dict[str, list[str]] = {}
    for p in paths:
        try:
            sch = spark.read.parquet(p).schema
        except Exception as e:
            if "NANOS" in str(e).upper():
                raise ValueError(f"landing file {p} holds nanosecond timestamps; "
                                 "re-export it with microsecond precision") from e
            raise
        groups.setdefault(sch.json(), []).append(p)
        schemas[p] = ([f.name for f in sch.fields], [widened_type(f.dataType) for f in sch.fields])
    rows = None
    for _, group in sorted(groups.items()):
        part = conform_landing_rows(_read_files(spark, group))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    carried = spark.createDataFrame(
        [(p.rsplit("/", 1)[-1], cols, types) for p, (cols, types) in schemas.items()],
        "FILE_NAME string, COLUMNS array<string>, TYPES array<string>",
    )
    return rows, carried


def read_landing_dir(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All ``*.parquet`` files directly in ``path`` (not recursive).

    A missing folder is an error; an empty one yields no rows.
    """
    files = [p for p, _ in _list_parquet_files(spark, path)]
    if not files:
        empty = spark.createDataFrame([], f"{SOURCE_FILE} string, {FILE_ROW} bigint, "
                                      + ", ".join(f"{n} {t}" for n, t in RAW_SCHEMA))
        return empty, spark.createDataFrame([], "FILE_NAME string, COLUMNS array<string>, TYPES array<string>")
    return read_landing_files(spark, files)


def manifest_columns(manifest: DataFrame) -> DataFrame:
    """Normalize a manifest to FILE_NAME, YEAR_MONTH, VERSION, ARRIVED_AT, COLUMNS, TYPES.

    TYPES, the widened type of each carried column, is NULL when the
    manifest does not record it (the rows' own types are used then).
    """
    have = {c.upper(): c for c in manifest.columns}
    types = F.col(have["TYPES"]) if "TYPES" in have else F.lit(None).cast("array<string>")
    return manifest.select(
        F.col(have["FILE_NAME"]).alias("FILE_NAME"),
        F.col(have["YEAR_MONTH"]).alias("YEAR_MONTH"),
        F.col(have["VERSION"]).cast("int").alias("VERSION"),
        F.col(have["ARRIVED_AT"]).cast("timestamp_ntz").alias("ARRIVED_AT"),
        F.col(have["COLUMNS"]).alias("COLUMNS"),
        types.alias("TYPES"),
    )
