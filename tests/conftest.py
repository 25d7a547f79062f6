"""Shared fixtures: one local Spark session, the data folders, and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["meter_samples", "resources", "meters", "collection_requests", "drive_frames",
          "arff_lines", "scored_rows", "timings", "experiment_steps", "events"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="faultlens-test-")
    session = (SparkSession.builder.master("local[*]").appName("faultlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "6g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def rows_of(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str):
    """The Spark result equals the DuckDB statement's result as a multiset, values rounded."""
    s_cols, s_rows = rows_of(df)
    d_cols, d_rows = duck(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = sorted((tuple(_norm(x) for x in r) for r in s_rows), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in d_rows), key=repr)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
