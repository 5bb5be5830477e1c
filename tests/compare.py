"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per exported table."""
    connection = duckdb.connect()
    for path in Path(export_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic sort order, nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    records = zip(
        *(table[name].to_pylist() for name in columns or table.column_names),
        strict=True,
    )
    return sorted(
        records,
        key=lambda row: [(value is not None, _round_if_float(value)) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, including duplicates, ignoring row order and floating-point error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _round_if_float(value: object) -> object:
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
