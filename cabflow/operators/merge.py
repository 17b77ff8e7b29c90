"""Upsert a sequence of deduplicated file batches into a table in one pass.

Loading files one after another into a table, where a batch row that
matches table rows on the key overwrites every column its file carries
(explicit NULLs included) and unmatched rows are inserted, has a closed
form: for each key and column, the value of the last file (in load order)
that has the key and carries the column wins, else the table's own value.
So table and batch rows are shuffled once, by pickup time, and windows over
each key find the values that win.  Rows come out in ranges of pickup time, so
they can be written by month without another shuffle.

Key matching is plain equality by default, where a NULL key part never
matches, so such rows are always inserted; ``null_safe=True`` makes NULL
match NULL, which makes reloading a file a no-op.

Each output row keeps ``_BIRTH``: 0 for rows that were in the table and the
load sequence number of the file that inserted it otherwise.  Key columns
never change after insert, so audit figures per prefix of the load sequence
follow from ``_BIRTH`` without replaying the loads.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.dedupe import is_first, keep_first
from cabflow.operators.spreading import tasks_for
from cabflow.sources.landing import FILE_ROW, SOURCE_FILE
from cabflow.sources.raw import AUDIT_KEY, BIRTH, BUSINESS_KEY, INGESTION_TS, PICKUP, SECOND

SEQ = "_SEQ"
LOAD_TS = "_LOAD_TS"
CARRIES = "_CARRIES"


def load_plan(manifest: DataFrame, order: list[str], load_ts: Column | None = None,
              files: DataFrame | None = None) -> DataFrame:
    """Number the files of a manifest in load order.

    Returns FILE_NAME, _SEQ (1..N), _LOAD_TS and _CARRIES (the file's column
    names upper-cased).  ``load_ts`` defaults to the arrival time.  The
    window runs over the manifest, one row per file.
    """
    m = manifest
    if files is not None:
        m = m.join(files.select("FILE_NAME"), "FILE_NAME", "left_semi")
    ts = load_ts if load_ts is not None else F.col("ARRIVED_AT")
    return m.select(
        "FILE_NAME",
        F.row_number().over(Window.orderBy(*order)).alias(SEQ),
        ts.cast("timestamp_ntz").alias(LOAD_TS),
        F.transform("COLUMNS", lambda c: F.upper(c)).alias(CARRIES),
        "ARRIVED_AT",
    )


def prepare_batches(rows: DataFrame, plan: DataFrame, keys: list[str] = BUSINESS_KEY) -> DataFrame:
    """Deduplicate each file on ``keys`` (first row wins) and attach its plan.

    Rows of files not in the plan are left out.  The plan has one row per
    file, so it is broadcast.
    """
    return with_plan(keep_first(rows, keys, [SOURCE_FILE], FILE_ROW), plan)


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Attach its file's plan to each row; rows of files not in the plan are left out.

    The column names are attached as one text (JSON), which is stored with a
    row in a fraction of the time that a list takes.
    """
    files = plan.select(F.col("FILE_NAME").alias(SOURCE_FILE), SEQ, LOAD_TS, F.to_json(CARRIES).alias(CARRIES))
    return rows.join(F.broadcast(files), SOURCE_FILE)


def carriers(files: DataFrame) -> Callable[[str], Column]:
    """Tells for a column name whether the file that a row's ``_SEQ`` numbers carries it.

    ``files`` has ``_SEQ`` and ``_CARRIES``, as plans and load logs do.  The
    lists are read once per file, as searching them for each row and column
    takes longer than all the rest of a load.
    """
    found = files.select(SEQ, CARRIES).distinct().collect()
    lists = [(r[SEQ], set(json.loads(r[CARRIES]) if isinstance(r[CARRIES], str) else r[CARRIES])) for r in found]
    return lambda c: F.col(SEQ).isin([seq for seq, names in lists if c.upper() in names])


def _any_null(keys: list[str]) -> Column:
    out = F.lit(False)
    for k in keys:
        out = out | F.col(k).isNull()
    return out


def fold_upsert(target: DataFrame, batches: DataFrame, keys: list[str] = BUSINESS_KEY,
                null_safe: bool = False, plan: DataFrame | None = None) -> DataFrame:
    """Apply batches (see :func:`with_plan`) to ``target``.

    Of a file's rows with one key only the first counts, so batches need not
    be deduplicated before.  ``target`` has the table's data columns and
    ``INGESTION_TS``.  Inserted rows get their file's ``_LOAD_TS`` as
    ``INGESTION_TS``; matched rows keep theirs.  Columns of the batches the
    table lacks are added (NULL on old rows); table columns keep their types.
    Nothing is deleted.  The ``plan`` spares a look for the files in ``batches``.
    """
    carries = carriers(batches if plan is None else plan)
    meta = {SOURCE_FILE, FILE_ROW, SEQ, LOAD_TS, CARRIES}
    t_types = {c: t for c, t in target.dtypes if c not in (INGESTION_TS, BIRTH)}
    b_types = {c: t for c, t in batches.dtypes if c not in meta}
    types = {**b_types, **t_types}
    data_cols = [*t_types, *(c for c in b_types if c not in t_types)]
    values = [c for c in data_cols if c not in keys]

    def side(df: DataFrame, own: dict, seq: Column, row: Column, loaded_at: str) -> DataFrame:
        return df.select(*[(F.col(c) if c in own else F.lit(None)).cast(types[c]).alias(c) for c in data_cols],
                         F.col(loaded_at).alias(INGESTION_TS), seq.cast("int").alias(SEQ), row.cast("bigint").alias(FILE_ROW))

    # Table rows stand before those of all files.
    rows = side(target, t_types, F.lit(0), F.lit(0), INGESTION_TS).unionByName(
        side(batches, b_types, F.col(SEQ), F.col(FILE_ROW), LOAD_TS)).repartitionByRange(tasks_for(target, batches), PICKUP)
    # With plain equality a key with a NULL part matches no other file's row.
    apart = [] if null_safe else [F.when(_any_null(keys), F.col(SEQ))]
    # A key's last row is the first one of the last file that has it.
    in_order = Window.partitionBy(*keys, *apart).orderBy(SEQ, F.desc(FILE_ROW))
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    # Columns that the same files carry are won by the same file, so one window function serves them all.
    together = defaultdict(list)
    for c in values:
        together[str(carries(c))].append(c)
    won = [F.coalesce(F.last(F.when(carries(cols[0]), F.struct(*cols)), ignorenulls=True).over(whole),
                      F.when(F.col(SEQ) == 0, F.struct(*cols))).alias(f"_WON_{i}") for i, cols in enumerate(together.values())]
    value = {c: F.col(f"_WON_{i}")[c].alias(c) for i, cols in enumerate(together.values()) for c in cols}
    folded = rows.select(*keys, *won, INGESTION_TS, F.col(SEQ).alias(BIRTH), is_first(in_order).alias("_FIRST"))
    # Every table row stays; a key that the table lacks is inserted once, by its first file.
    return folded.where((F.col(BIRTH) == 0) | F.col("_FIRST")).select(*[value.get(c, F.col(c)) for c in data_cols], INGESTION_TS, BIRTH)


def with_second(folded: DataFrame, audit_key: list[str] = AUDIT_KEY) -> DataFrame:
    """Mark the second row of each audit key in the order of birth: the one that makes it a duplicate group.

    The key holds the pickup time, so folded rows are not shuffled again.
    """
    return folded.withColumn(SECOND, F.row_number().over(Window.partitionBy(*audit_key).orderBy(BIRTH)) == 2)


def audit_by_file(folded: DataFrame, plan: DataFrame, distance: str = "TRIP_DISTANCE", baseline: DataFrame | None = None) -> DataFrame:
    """One audit row per loaded file describing the table right after it.

    total_rows, duplicate_groups (audit-key groups holding more than one
    row, NULLs grouped together), buffer_rows (0: nothing is left unmerged)
    and the unrounded min, max and mean distance.  Keys and distance never
    change after insert, so the table after file s is the rows born at or
    before s; the per-file figures are running totals over at most one row
    per file.  ``folded`` comes from :func:`with_second`.  ``baseline`` (one
    row: n, dn, dsum, dmin, dmax, dups) adds table rows outside it that the
    load did not touch.
    """
    per_birth = folded.groupBy(BIRTH).agg(*_figures(distance))
    if baseline is not None:
        per_birth = per_birth.unionByName(baseline.withColumn(BIRTH, F.lit(0))).groupBy(BIRTH).agg(
            *[F.sum(c).alias(c) for c in ("n", "dn", "dsum", "dups")], F.min("dmin").alias("dmin"), F.max("dmax").alias("dmax"))
    steps = plan.select(F.col(SEQ).alias(BIRTH), "FILE_NAME", "ARRIVED_AT").unionByName(
        plan.sparkSession.createDataFrame([(0, None, None)], f"{BIRTH} int, FILE_NAME string, ARRIVED_AT timestamp_ntz"))
    figures = steps.join(per_birth, BIRTH, "left")
    upto = Window.orderBy(BIRTH).rowsBetween(Window.unboundedPreceding, 0)
    return figures.select(
        BIRTH,
        "FILE_NAME",
        F.col("ARRIVED_AT").alias("timestamp"),
        F.coalesce(F.sum("n").over(upto), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("dups").over(upto), F.lit(0)).cast("bigint").alias("duplicate_groups"),
        F.lit(0).cast("bigint").alias("buffer_rows"),
        F.min("dmin").over(upto).cast("double").alias("min_distance"),
        F.max("dmax").over(upto).cast("double").alias("max_distance"),
        (F.sum("dsum").over(upto) / F.sum("dn").over(upto)).cast("double").alias("avg_distance"),
    ).where(F.col(BIRTH) > 0)


def _figures(distance: str) -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.count(distance).alias("dn"), F.sum(distance).cast("double").alias("dsum"),
            F.min(distance).alias("dmin"), F.max(distance).alias("dmax"), F.count_if(SECOND).alias("dups")]


def month_statistics(table: DataFrame, month_col: str, distance: str = "TRIP_DISTANCE") -> DataFrame:
    """Per month: rows, audit-key groups with repeats and distance figures of rows from :func:`with_second`.

    Audit keys contain the pickup time, so a group never spans two months
    and per-month figures add up to the table's.
    """
    return table.groupBy(month_col).agg(*_figures(distance))


def table_audit(table: DataFrame, at_lit: Column, distance: str = "TRIP_DISTANCE",
                audit_key: list[str] = AUDIT_KEY, buffer_rows: int = 0) -> DataFrame:
    """One audit row describing a table now.

    A single grouped pass per audit key, then one global aggregate over the
    groups: row count, groups with more than one row and distance figures.
    """
    per_key = table.groupBy(*audit_key).agg(
        F.count(F.lit(1)).alias("c"),
        F.count(distance).alias("dn"),
        F.sum(distance).alias("dsum"),
        F.min(distance).alias("dmin"),
        F.max(distance).alias("dmax"),
    )
    return per_key.agg(
        at_lit.alias("timestamp"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("c") > 1).cast("bigint").alias("duplicate_groups"),
        F.lit(buffer_rows).cast("bigint").alias("buffer_rows"),
        F.min("dmin").cast("double").alias("min_distance"),
        F.max("dmax").cast("double").alias("max_distance"),
        (F.sum("dsum") / F.sum("dn")).cast("double").alias("avg_distance"),
    )
