"""Intermediate tables in the shared work folder; writing one cuts the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabflow.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh shared folder and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
