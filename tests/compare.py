"""Helpers for comparing results as multisets of rows and running the library's SQL statements in DuckDB."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame

from airtally import sql

INPUT_TABLES = (
    "raw_brasil",
    "raw_mexico",
    "inbox_lines",
    "ref_canales",
    "ref_marcas",
    "ref_edits",
    "billed_spots",
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_sql_statement(name: str, data_dir: str) -> pyarrow.Table:
    """Run the named SQL statement against the tables in `data_dir` and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql.build_standalone_query(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pyarrow.Table, expected: DataFrame | pyarrow.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _as_arrow(table: DataFrame | pyarrow.Table) -> pyarrow.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _get_column_types(table: pyarrow.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pyarrow.Table) -> list[tuple]:
    float_mask = [pyarrow.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_values, [
            f"{value or 0:.6e}" + str(value is None)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=sort_key)


def _strip_timezone(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6)
    return one == other
