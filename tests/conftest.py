"""Shared fixtures: one local Spark session, and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and, when
present, ``odd``: a small copy of the tables with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("quarry-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="quarry-test-")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.conf.set("spark.quarry.outputDir", scratch + "/out")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture()
def fresh_output(spark):
    """A new output root for tests that run streaming jobs or write tables."""
    path = tempfile.mkdtemp(prefix="quarry-out-")
    old = spark.conf.get("spark.quarry.outputDir")
    spark.conf.set("spark.quarry.outputDir", path)
    yield path
    spark.conf.set("spark.quarry.outputDir", old)


def _null_first(t):
    return tuple((v is not None, v) for v in t)


def rows(df, *cols):
    """Sorted list of tuples of ``cols`` (all columns when none given); nulls first."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_null_first)


def sort_rows(items):
    """Sort expected tuples the way ``rows`` does."""
    return sorted(items, key=_null_first)


def write_tables(spark, folder, **tables):
    """Write made-up tables (name -> (rows, schema)) as Parquet files in ``folder``."""
    for name, (data, schema) in tables.items():
        df = spark.createDataFrame(data, schema).coalesce(1)
        tmp = os.path.join(folder, f"_{name}")
        df.write.mode("overwrite").parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))
    return folder
