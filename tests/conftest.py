"""Shared fixtures: one Spark session, source folders and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from martforge.sources import SOURCE_TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def source_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("martforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sources_dir() -> str:
    return source_dir("sf0.01")


def duck_views(folder: str):
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(sources_dir):
    con = duck_views(sources_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small copies of the tables with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    con = duck_views(odd_dir)
    yield con
    con.close()


def _norm(value):
    if isinstance(value, float):
        return float(f"{value:.9g}") if math.isfinite(value) else value
    return value


def _sort_key(row):
    return tuple((v is None, "" if v is None else (str(type(v).__name__), v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False) -> None:
    """Multiset (or ordered) equality of two row lists, floats compared with a tolerance."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"row {i} column {j}: spark {a} vs reference {b}"
