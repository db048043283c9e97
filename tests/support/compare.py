"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftlens.schemas import TABLE_SCHEMAS
from shiftlens.sources.tables import table_path
from shiftlens.sql_specs import load_sql_specs

SQL_SPECS = load_sql_specs()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def run_sql_spec(name: str, data_dir: str) -> pa.Table:
    """Run the named query's SQL spec in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(SQL_SPECS[name]).to_arrow_table()


def collect_spec_rows(name: str, data_dir: str) -> list[dict]:
    return run_sql_spec(name, data_dir).to_pylist()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Like `assert_same_rows`, but also check column order and types."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_same_rows(actual, expected.to_pylist())


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[Mapping]) -> None:
    """Assert that columns and rows match, including duplicates, with a tolerance for floats."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    columns = actual_table.column_names
    expected = list(expected)
    if expected:
        assert sorted(columns) == sorted(expected[0])
    actual_rows, expected_rows = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual_table.to_pylist(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row and not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert dict(zip(columns, actual_row)) == dict(zip(columns, expected_row))
    assert len(actual_rows) == len(expected_rows)


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def _sort_key(row: tuple) -> list:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]
