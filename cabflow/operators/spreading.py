"""Shuffle rows into tasks that can sort their share in memory.

Windows over trips sort whole rows.  By default adaptive execution aims at
tasks of 64 MB of compressed shuffle data, which need about ten times that
memory to be sorted and spill to disk when several run in one executor.  Here
the number of tasks follows the number of rows, so a task's memory stays the
same however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 200_000
LEAST_ROWS = 20_000


def tasks_for(*frames: DataFrame) -> int:
    """How many tasks the frames' rows need together, two at least; small tables still use all cores."""
    rows = sum(df.count() for df in frames)
    cores = frames[0].sparkSession.sparkContext.defaultParallelism
    return max(2, 1 + max(rows // ROWS_PER_TASK, min(rows // LEAST_ROWS, cores - 1)))


def spread(df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """The rows with those of equal ``keys`` in one task, ready for windows over these keys."""
    return df.repartition(tasks or tasks_for(df), *exact(df, keys))


def exact(df: DataFrame, keys: tuple[str, ...]) -> list[str]:
    """The keys that are not floating-point numbers.

    Windows treat 0.0 and -0.0 as equal, a plain shuffle does not, so rows
    that lie by such a key would be shuffled once more.
    """
    types = dict(df.dtypes)
    return [k for k in keys if types[k] not in ("double", "float")]
