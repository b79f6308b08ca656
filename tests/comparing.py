"""Helpers for comparing Spark results with each other and with their reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from vialtrace.statements import build_statement

TOLERANCE = 1e-9


def run_duckdb_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error doesn't affect row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [column.type.id for column in actual] == [
        column.type.id for column in expected
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}: {actual_row} != {expected_row}"


def assert_matches_reference_sql(
    actual: DataFrame, query_name: str, data_dir: Path | str
) -> None:
    assert_same_rows(actual, run_duckdb_sql(data_dir, build_statement(query_name)))
