"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it must be set.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from indexlake.session import SESSION_DEFAULTS

INPUT_TABLES = ("cpi_data", "categories", "state_regions", "load_metadata")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("indexlake-tests")
    for key, value in {**SESSION_DEFAULTS, "spark.sql.shuffle.partitions": "8"}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="indexlake-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the input tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for table in INPUT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _clean(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def row_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_clean(v) for v in r) for r in df.collect()]


def assert_same_rows(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    """The DataFrame and the DuckDB statement give the same columns and rows."""
    rel = duck(data_dir).sql(sql)
    assert df.columns == rel.columns
    got = rows_of(df)
    want = [tuple(_clean(v) for v in r) for r in rel.fetchall()]
    if not ordered:
        got, want = sorted(got, key=row_key), sorted(want, key=row_key)
    assert len(got) == len(want)
    assert got == want
