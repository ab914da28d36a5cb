"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import Row

from crashlens.session import build_session

TABLES = ("accident", "vehicle", "accident_batch", "vehicle_batch", "crash_archives")


def data_root(name: str) -> str:
    """A test table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4)
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the tables under ``root`` registered as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{root}/{t}.parquet'")
    return con


def plain(value):
    """Nested rows as dictionaries, as DuckDB gives them."""
    if isinstance(value, Row):
        return {k: plain(v) for k, v in value.asDict().items()}
    return [plain(v) for v in value] if isinstance(value, list) else value


def rows_of(df) -> list[tuple]:
    return [tuple(map(plain, r)) for r in df.collect()]


def _row_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def same_rows(actual: list[tuple], expected: list[tuple]) -> bool:
    return sorted(actual, key=_row_key) == sorted((tuple(r) for r in expected), key=_row_key)
