"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pytest

from visionlab.session import build_session

PROJECT_TABLES = ("image_files", "features", "predictions", "test_logits", "batch_losses",
                  "run_results", "matrix_files", "experiment_plan")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="visionlab-tests-")
    s = build_session("local[4]", "visionlab-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                             "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                             "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="visionlab-case-")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the project tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _plain_time(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _canon(v, digits):
    v = _plain_time(v)
    if isinstance(v, float):
        return None if v != v else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows, digits: int = 6):
    """Rows as sortable tuples; floats rounded for ordering only."""
    return sorted((tuple(r) for r in rows), key=lambda r: repr(_canon(r, digits)))


def _close(a, b, tol) -> bool:
    a, b = _plain_time(a), _plain_time(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return (a is None or a != a) and (b is None or b != b)
        if a != a or b != b:
            return a != a and b != b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (bytes, bytearray, memoryview)) or isinstance(b, (bytes, bytearray, memoryview)):
        return bytes(a) == bytes(b)
    return a == b


def same_rows(got, want, tol: float = 1e-9) -> bool:
    g, w = normalise(got), normalise(want)
    return len(g) == len(w) and all(_close(a, b, tol) for a, b in zip(g, w))


def assert_same(df, con, sql: str, tol: float = 1e-9):
    got = [tuple(r) for r in df.collect()]
    want = con.execute(sql).fetchall()
    assert len(got) == len(want), (len(got), len(want))
    assert same_rows(got, want, tol), (normalise(got)[:5], normalise(want)[:5])
