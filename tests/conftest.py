"""Shared Spark session and data locations for the tests.

``TEST_DATA_DIR`` must name the folder that holds ``sf0.001``, ``sf0.01``
and ``sf0.1``; tests that need the tables fail without it.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickbars-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickbars-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture
def tmp(tmp_path) -> str:
    return str(tmp_path)


def _plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def rows(df, order=None):
    """Collected rows as plain tuples (NaN as the text NaN), sorted for order-free comparison."""
    out = [tuple(_plain(v) for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
