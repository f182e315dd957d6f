"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from marquee.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[8]", "marquee-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-tests-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def _duckdb(base_dir: str, sql: str):
    """Run DuckDB SQL over the Parquet tables of ``base_dir``, registered as views."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{name}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql)


def duckdb_frame(base_dir: str, sql: str):
    return _duckdb(base_dir, sql).df()


def _norm(value):
    """Comparable form of a cell: whole floats as int, other floats to ten significant digits,
    decimals as floats, midnight times as dates.  NaN and NULL stay apart."""
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return int(value) if value.is_integer() and abs(value) < 2**53 else float(f"{value:.10g}")
    if isinstance(value, datetime.datetime):
        value = value.replace(tzinfo=None)
        return value.date() if value.time() == datetime.time(0) else value
    return value


def _rows(table):
    return sorted((tuple(map(_norm, row.values())) for row in table.to_pylist()), key=repr)


def assert_same_bag(spark_df, base_dir: str, sql: str):
    """The Spark result and that of DuckDB SQL over the same tables hold the same rows (floats to ten digits)."""
    got, expected = spark_df.toArrow(), _duckdb(base_dir, sql).to_arrow_table()
    assert got.column_names == expected.column_names
    a, b = _rows(got), _rows(expected)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
