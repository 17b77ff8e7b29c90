"""Session settings and the shared work folder.

Jobs that write tables put them under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage that every
executor can reach.  A caller that has no such folder must set one before
running a writing job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: wall-clock values in UTC, adaptive execution
# for skewed pickup zones and runtime partition coalescing.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A task that writes a few months keeps a file open for each instead of sorting its rows by month.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Rows with long texts travel to Python in batches of a few megabytes.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def build_session(master: str | None = None, app_name: str = "cabflow", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables."""
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; writing jobs need a shared folder for their tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared work folder."""
    return f"{checkpoint_dir(spark)}/cabflow-runs/{name}-{uuid.uuid4().hex[:12]}"
