"""Helper for comparing a query result with reference SQL over the same documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tests import comparison


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    documents_cte = f"WITH documents AS (FROM '{data_dir}/documents.parquet')"
    comparison.assert_matches_sql(df, f"{documents_cte} FROM ({query})", data_dir)
