"""Helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.model import to_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    columns = (
        f"cast(NULL AS {sql_type}) AS `{name}`"
        for name, sql_type in column_types.items()
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def from_dicts(
    spark: SparkSession,
    rows: Iterable[Mapping[str, Any]],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python workers in the plan."""
    schema = StructType.fromDDL(to_ddl(column_types))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
