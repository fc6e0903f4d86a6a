"""Helpers for comparing query results as multisets of rows."""

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import duckdb
from pyspark.sql import DataFrame

from tourlake.sources.inputs import SCHEMAS

_DUCKDB_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def _normalize_nan(value):
    if isinstance(value, list):
        return tuple(map(_normalize_nan, value))
    if isinstance(value, datetime):
        return round(value.timestamp() * 1e6)
    if isinstance(value, Decimal):
        return int(value) if value == int(value) else Fraction(value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_rows(rows) -> list[tuple]:
    """Normalize rows and sort by non-float values first, so floating-point error cannot reorder distinct rows."""

    def sort_key(row: tuple) -> tuple:
        exact_key = repr([0.0 if isinstance(value, float) else value for value in row])
        return exact_key, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(_normalize_nan, row)) for row in rows), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert that two DataFrames or lists of tuples have the same rows, counting duplicates and ignoring order."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert (
            left == right
            or len(left) == len(right)
            and all(map(_values_equal, left, right))
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    expected = connect(data_dir).sql(sql)
    types = [str(dtype).lower() for dtype in expected.types]
    expected_dtypes = [
        (name, _DUCKDB_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows_equal(df, expected.fetchall())
