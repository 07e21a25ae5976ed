"""Helpers for comparing Spark results with DuckDB results or lists of expected rows."""

from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

TABLES = ("reports", "feed_lines", "capture_lines")


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(query).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Compare floats last, so rounding errors cannot reorder rows that differ in other columns."""
    exact_key = [repr(value) if not isinstance(value, float) else "" for value in row]
    return exact_key, [value for value in row if isinstance(value, float)]


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(_normalize_value, row.values())) for row in arrow_table.to_pylist()
    ]


def collect_sorted_rows(table: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by value."""
    return sorted(
        table if isinstance(table, list) else collect_rows(table), key=_sort_key
    )


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[:20],
        expected_rows[:20],
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(actual: pa.Table, data_dir: Path | str, query: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual, expected)
