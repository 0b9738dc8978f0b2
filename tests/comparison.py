"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same data."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from landfall.operators.frames import from_dicts
from landfall.plain_sql import with_shared_ctes
from landfall.sources.tables import TABLES

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs, such as ``records`` and ``keyed``."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using floating-point values only to break ties."""

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (False, 0) if v is None or isinstance(v, float) else (True, v) for v in row
        ]
        return exact_keys + [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the query result, ignoring row order."""
    with connect(data_dir) as connection:
        result = connection.sql(query)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, types))
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(df.collect(), result.fetchall())


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    types = dict(column.split() for column in schema.split(", "))
    return from_dicts(spark, (dict(zip(types, row)) for row in rows), types)


def data_files(directory: Path) -> dict[str, int]:
    """Map the relative path of each data file under ``directory`` to its modification time."""
    files = (path for path in directory.rglob("part-*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}
