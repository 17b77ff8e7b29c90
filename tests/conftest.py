"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cabflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Tests name their own scratch checkpoint folder, as no cluster sets one.
    ckpt = tempfile.mkdtemp(prefix="cabflow-test-ckpt-")
    s = build_session(
        master="local[8]",
        app_name="cabflow-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": ckpt,
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
