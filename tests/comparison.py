"""Helpers for comparing Spark results with the SQL specifications run on DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from seatwise.specifications import build_standalone_query

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def open_database(data_dir: str):
    """Open an in-memory DuckDB database with a view over each Parquet source in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return conn


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query against the sources in ``data_dir`` and the SQL specifications' relations, and return its rows."""
    return open_database(data_dir).execute(build_standalone_query(query)).fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, ignoring order and allowing a small float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as ``sql`` run on the sources in ``data_dir``."""
    conn = open_database(data_dir)
    conn.execute(f"CREATE TABLE expected AS {sql}")
    duckdb_schema = conn.execute(
        "SELECT column_name, column_type FROM (DESCRIBE expected)"
    ).fetchall()
    expected_types = [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_schema
    ]
    assert (
        result.dtypes == expected_types
    ), f"got {result.dtypes}, expected {expected_types}"
    assert_same_rows(
        result.collect(), conn.execute("SELECT * FROM expected").fetchall()
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
