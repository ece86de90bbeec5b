"""Helpers for comparing Spark results against a DuckDB query over the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tabwright.domains.tables import SCHEMAS, table_path

SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "array<int>": "INTEGER[]",
    "array<double>": "DOUBLE[]",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each table registered as a view of the same name."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert [
            (name, SQL_TYPES[dtype]) for name, dtype in result.dtypes
        ] == expected_schema, (result.dtypes, expected_schema)
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(map(tuple, actual), key=_sort_key),
        sorted(map(tuple, expected), key=_sort_key),
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
