"""Helpers for comparing Spark results with DuckDB results or inline expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillwatch.schema import KEY
from tillwatch.sources.tables import TABLES, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def as_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def values(df: DataFrame, column: Column | str) -> list:
    """Collect one column of a `made_up.transactions` DataFrame in input row order."""
    keyed_values = as_tuples(df.select(KEY, column))
    return [value for _, value in sorted(keyed_values, key=lambda row: int(row[0][1:]))]


def assert_rows_equal(
    actual: pa.Table | DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows = sorted(as_tuples(actual), key=_order)
    expected_rows = sorted(map(tuple, expected), key=_order)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}\ninstead of {expected_row}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, column order, types and rows."""
    assert actual.column_names == expected.column_names
    assert list(map(str, actual.schema.types)) == list(map(str, expected.schema.types))
    assert_rows_equal(actual, as_tuples(expected))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a Spark result matches its DuckDB reference query."""
    assert_tables_equal(result_df.toArrow(), run_sql(sql, data_dir))


def _order(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder keyed rows."""
    exact_values = [repr(value) for value in row if not _is_finite_number(value)]
    numbers = [value for value in row if _is_finite_number(value)]
    return exact_values, [
        value if value == int(value) else float(f"{value:.6g}") for value in numbers
    ]


def _is_finite_number(value: object) -> bool:
    return isinstance(value, int | float) and math.isfinite(value)


def _values_match(value: object, other: object) -> bool:
    if (
        _is_finite_number(value)
        and _is_finite_number(other)
        and float in (type(value), type(other))
    ):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other or repr(value) == repr(other)
