"""Declarative data-quality checks over DataFrames.

A check selects violations and passes when there are none.  All row-level
checks of one table are fused into a single aggregate, so a table is read
once however many checks it has; uniqueness checks add one grouped pass
each, and quantile checks one too.  Results share one shape:

    table_name, check_name, column_name, severity, failures, observed, status

``status`` is 'pass' when failures is 0, else the severity ('warn' or
'error').
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cabflow.functions.columns import ntz_lit
from cabflow.operators.quantiles import quantile_row

RESULT_SCHEMA = (
    "table_name string, check_name string, column_name string, severity string, "
    "failures bigint, observed double, status string"
)
RESULT_COLUMNS = ["table_name", "check_name", "column_name", "severity", "failures", "observed", "status"]


@dataclass(frozen=True)
class Check:
    """One configured check.

    kind: not_null, unique, compound_unique, range, time_range, in_set,
    pair_greater, positive, row_count, quantile, ratio, mean.
    """

    kind: str
    columns: tuple[str, ...] = ()
    severity: str = "error"
    lo: object = None
    hi: object = None
    values: tuple = ()
    q: float | None = None
    predicate: str | None = None
    params: dict = field(default_factory=dict)

    @property
    def column_name(self) -> str | None:
        return ",".join(c.lower() for c in self.columns) if self.columns else None


def not_null(col: str, severity: str = "error") -> Check:
    return Check("not_null", (col,), severity)


def unique(col: str, severity: str = "error") -> Check:
    return Check("unique", (col,), severity)


def compound_unique(cols: list[str], severity: str = "error") -> Check:
    return Check("compound_unique", tuple(cols), severity)


def in_range(col: str, lo=None, hi=None, severity: str = "error") -> Check:
    return Check("range", (col,), severity, lo=lo, hi=hi)


def time_range(col: str, lo, hi, severity: str = "error") -> Check:
    return Check("time_range", (col,), severity, lo=lo, hi=hi)


def in_set(col: str, values, severity: str = "error") -> Check:
    return Check("in_set", (col,), severity, values=tuple(values))


def pair_greater(a: str, b: str, severity: str = "error") -> Check:
    return Check("pair_greater", (a, b), severity)


def positive(col: str, severity: str = "error") -> Check:
    return Check("positive", (col,), severity)


def row_count(lo: int, hi: int, severity: str = "error") -> Check:
    return Check("row_count", (), severity, lo=lo, hi=hi)


def quantile(col: str, q: float, lo, hi, severity: str = "error") -> Check:
    return Check("quantile", (col,), severity, lo=lo, hi=hi, q=q)


def ratio(col: str, predicate: str, limit: float, severity: str = "warn") -> Check:
    """Fails when the share of rows meeting ``predicate`` (SQL) exceeds ``limit``."""
    return Check("ratio", (col,), severity, hi=limit, predicate=predicate)


def mean(col: str, lo, hi, severity: str = "error") -> Check:
    return Check("mean", (col,), severity, lo=lo, hi=hi)


def _typed_literal(value, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return ntz_lit(value)
    if dtype == "date":
        return F.lit(value.isoformat() if isinstance(value, dt.date) else str(value)).cast("date")
    return F.lit(value).cast(dtype)


def _outside(c: Column, lo: Column | None, hi: Column | None) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < lo)
    if hi is not None:
        cond = cond | (c > hi)
    return c.isNotNull() & cond


def _violation(check: Check, dtypes: dict[str, str]) -> Column | None:
    """Per-row violation predicate of a row-level check, or None."""
    cols = [F.col(c) for c in check.columns]
    if check.kind == "not_null":
        return cols[0].isNull()
    if check.kind in ("range", "time_range"):
        t = dtypes[check.columns[0]]
        lo = None if check.lo is None else _typed_literal(check.lo, t)
        hi = None if check.hi is None else _typed_literal(check.hi, t)
        return _outside(cols[0], lo, hi)
    if check.kind == "in_set":
        t = dtypes[check.columns[0]]
        return cols[0].isNotNull() & ~cols[0].isin(*[_typed_literal(v, t) for v in check.values])
    if check.kind == "pair_greater":
        a, b = cols
        return a.isNotNull() & b.isNotNull() & ~(a > b)
    if check.kind == "positive":
        return cols[0].isNotNull() & (cols[0] <= 0)
    return None


def _status(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(severity)


def _row(table: str, check: Check, failures: Column, observed: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check.kind).alias("check_name"),
        F.lit(check.column_name).cast("string").alias("column_name"),
        F.lit(check.severity).alias("severity"),
        failures.cast("bigint").alias("failures"),
        observed.cast("double").alias("observed"),
    )


def _bounded_flag(value: Column, lo, hi) -> Column:
    bad = value.isNull()
    if lo is not None:
        bad = bad | (value < F.lit(lo))
    if hi is not None:
        bad = bad | (value > F.lit(hi))
    return F.when(bad, 1).otherwise(0)


def _aggregates(checks: list[Check], dtypes: dict[str, str]) -> list[tuple[Check, Column, Column]]:
    """Failures and observed value of every check that one aggregate over the table answers."""
    fused = []
    n = F.count(F.lit(1))
    for ch in checks:
        v = _violation(ch, dtypes)
        if v is not None:
            fused.append((ch, F.count_if(v), F.lit(None)))
        elif ch.kind == "row_count":
            fused.append((ch, _bounded_flag(n, ch.lo, ch.hi), n))
        elif ch.kind == "ratio":
            share = F.try_divide(F.count_if(F.expr(ch.predicate)).cast("double"), n.cast("double"))
            fused.append((ch, F.when(share > F.lit(ch.hi), 1).otherwise(0), share))
        elif ch.kind == "mean":
            m = F.avg(F.col(ch.columns[0]))
            fused.append((ch, _bounded_flag(m, ch.lo, ch.hi), m))
    return [(ch, failures.cast("bigint").alias(f"f{i}"), observed.cast("double").alias(f"o{i}"))
            for i, (ch, failures, observed) in enumerate(fused)]


def _aggregated(one: DataFrame, table: str, fused: list[tuple[Check, Column, Column]]) -> DataFrame:
    """A row per check from the single row that holds all its aggregates."""
    rows = [_row(table, ch, F.col(f"f{i}"), F.col(f"o{i}")) for i, (ch, _, _) in enumerate(fused)]
    return one.select(F.explode(F.array(*rows)).alias("r"))


def _grouped(df: DataFrame, table: str, checks: list[Check]) -> list[DataFrame]:
    """A row for each check that has to group the table by a value."""
    parts = []
    n = F.count(F.lit(1))
    for ch in checks:
        if ch.kind in ("unique", "compound_unique"):
            keyed = df.select(*ch.columns)
            if ch.kind == "unique":
                keyed = keyed.where(F.col(ch.columns[0]).isNotNull())
            else:
                any_set = F.lit(False)
                for c in ch.columns:
                    any_set = any_set | F.col(c).isNotNull()
                keyed = keyed.where(any_set)
            repeated = keyed.groupBy(*ch.columns).agg(n.alias("c")).where(F.col("c") > 1)
            parts.append(repeated.agg(n.alias("f")).select(
                F.explode(F.array(_row(table, ch, F.col("f"), F.lit(None)))).alias("r")))
        elif ch.kind == "quantile":
            outside = F.when(~F.col("observed").between(ch.lo, ch.hi), 1).otherwise(0)
            parts.append(quantile_row(df, ch.columns[0], ch.q).select(_row(table, ch, outside, F.col("observed")).alias("r")))
    return parts


def _results(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("r.*")
    return out.withColumn("status", _status(F.col("failures"), F.col("severity"))).select(*RESULT_COLUMNS)


def run_table_checks(df: DataFrame, table: str, checks: list[Check]) -> DataFrame:
    """Run ``checks`` on one table and return one result row per check."""
    fused = _aggregates(checks, dict(df.dtypes))
    parts = [_aggregated(df.agg(*[c for f in fused for c in f[1:]]), table, fused)] if fused else []
    return _results(parts + _grouped(df, table, checks))


@dataclass
class CheckedTable:
    """A stored table, its number of rows and the results of its checks."""

    stored: DataFrame
    rows: int
    results: DataFrame


def write_checked(df: DataFrame, path: str, table: str, checks: list[Check]) -> CheckedTable:
    """Store ``df`` at ``path`` and run ``checks`` on it.

    Everything that an aggregate answers is measured while the rows are
    written.  Only uniqueness and quantiles read the stored table.
    """
    spark, seen = df.sparkSession, Observation()
    fused = _aggregates(checks, dict(df.dtypes))
    measured = [c for f in fused for c in f[1:]]
    df.observe(seen, F.count(F.lit(1)).alias("n"), *measured).write.mode("overwrite").parquet(path)
    stored, found = spark.read.parquet(path), seen.get
    kinds = ", ".join(f"f{i} bigint, o{i} double" for i in range(len(fused)))
    parts = []
    if fused:
        one = spark.createDataFrame([tuple(found[f"{k}{i}"] for i in range(len(fused)) for k in "fo")], kinds)
        parts.append(_aggregated(one, table, fused))
    return CheckedTable(stored, found["n"], _results(parts + _grouped(stored, table, checks)))


def run_suite(tables: dict[str, DataFrame], suite: dict[str, list[Check]]) -> DataFrame:
    """Run a suite over named tables: one fused pass per table."""
    out = None
    for name, checks in suite.items():
        part = run_table_checks(tables[name], name, checks)
        out = part if out is None else out.unionByName(part)
    return out
