"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fieldtally.queries.crosscheck import build_duckdb_sql
from fieldtally.sources.tables import INPUT_SCHEMAS, table_path

RUN_TIME_COLUMNS = ("loaded_at", "created_at")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as sorted tuples with naive UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match, ignoring run timestamps. Doubles use a tolerance because summation order may vary."""
    actual_rows = collect_sorted_rows(actual.drop(*RUN_TIME_COLUMNS))
    expected_rows = (
        collect_sorted_rows(expected.drop(*RUN_TIME_COLUMNS))
        if isinstance(expected, DataFrame)
        else _sort_rows(expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert len(row) == len(expected_row) and all(
                map(_is_close, row, expected_row)
            ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_duckdb(query_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run one of the library's DuckDB queries and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(table_path(data_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.execute(build_duckdb_sql(query_name))
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_duckdb(actual: DataFrame, query_name: str, data_dir: str) -> None:
    columns, rows = run_duckdb(query_name, data_dir)
    assert actual.drop(*RUN_TIME_COLUMNS).columns == columns
    assert_same_rows(actual, rows)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    normalized = [
        tuple(
            cell.replace(tzinfo=None) if isinstance(cell, datetime) else cell
            for cell in row
        )
        for row in rows
    ]
    return sorted(
        normalized, key=lambda row: [(cell is not None, cell) for cell in row]
    )


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-11, abs_tol=1e-11)
    return value == other
