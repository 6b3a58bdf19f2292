"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

INPUT_TABLES = [
    "entries",
    "notes",
    "transfers",
    "transfer_responses",
    "head_responses",
    "ledger",
    "leaderboard",
    "global_state",
    "run_log",
]

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with one view per input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_rows(rows) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=non_float_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-12)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in expected.types]
        dtypes = [SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in dtypes]
        assert result.dtypes == list(zip(expected.columns, dtypes, strict=True))
        assert_same_rows(result.collect(), expected.fetchall())
