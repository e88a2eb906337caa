"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from nearstock.check_sql import SqlStatementRegistry
from nearstock.sources.schemas import TABLES

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the warehouse tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(location, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 5) for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-8,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"\nfound    {actual_row}\nexpected {expected_row}\n({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows against {len(expected_rows)}"


def assert_matches_duckdb(actual_df: DataFrame, sql: str, location: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    with connect_duckdb(location) as connection:
        relation = connection.sql(sql)
        spark_types = [
            SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in relation.types
        ]
        expected_dtypes = list(zip(relation.columns, spark_types))
        expected_rows = relation.fetchall()
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"\nfound    {actual_df.dtypes}\nexpected {expected_dtypes}"
    assert_rows_equal(actual_df, expected_rows)
    return len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final adaptive plan, in which reused exchanges do not repeat their scans."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def run_duckdb_query(location: str, sql: str, *dependencies: str) -> list[tuple]:
    """Return the rows of a DuckDB query, exposing the registered statements named in ``dependencies`` as views."""
    with connect_duckdb(location) as connection:
        for name in dependencies:
            connection.sql(SqlStatementRegistry()[name]).create_view(name)
        return connection.sql(sql).fetchall()
