"""Tests that loads deduplicate exactly and shuffle only candidate duplicates."""

from __future__ import annotations

from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from landfall.operators.keys import deduplicate_with_counts
from landfall.plain_sql import load_plain_sql
from landfall.registry import queries
from landfall.warehouse import staging
from tests.comparison import assert_matches_sql, collect_sorted
from tests.made_up import arrival, write_folder

LOADS = [
    "late_member_rekey",
    "saved_quality_read",
    "star_load",
    "completeness_report",
    "calendar_integrity_check",
    "saved_month_read",
    "star_integrity_check",
    "dimension_changes",
    "load_restart",
    "new_files_load",
]


@pytest.fixture
def shuffled_records(monkeypatch) -> list[int]:
    """Record the row count of each Parquet write whose plan shuffles full records."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if (
            "hashpartitioning(cicid"
            in writer._df._jdf.queryExecution().executedPlan().toString()
        ):
            row_counts.append(writer._df.count())
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return row_counts


@pytest.mark.parametrize("name", LOADS)
def test_only_records_with_duplicate_ids_are_shuffled(
    spark, tmp_path, shuffled_records, name
):
    rows = [arrival(cicid=n) for n in (*range(100), 7)] + [
        arrival(cicid=7, i94port="WEB")
    ]
    data_dir = write_folder(tmp_path, arrivals=rows)
    query = queries()[name]
    assert_matches_sql(query(spark, data_dir), load_plain_sql(query), data_dir)
    # A restart reloads the interrupted delivery.
    assert shuffled_records == ([2, 2] if name == "load_restart" else [2])


@pytest.mark.parametrize("blocks", [1, 16, staging.FILTER_BLOCKS])
def test_duplicate_counts_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(staging, "FILTER_BLOCKS", blocks)
    df = spark.range(0, 3_000, numPartitions=4).selectExpr(
        "CASE WHEN id < 500 THEN 7 WHEN id < 2000 THEN nullif(id % 200, 0) ELSE -id END AS k",
        "nullif(id % 3, 0) AS value",
    )
    assert collect_sorted(staging.stage_distinct(df, ["k"], "test")) == collect_sorted(
        deduplicate_with_counts(df)
    )
    assert collect_sorted(staging.stage_distinct(df.limit(0), ["k"], "test")) == []


def test_rows_differing_only_in_cleaned_values_are_not_duplicates(spark, tmp_path):
    # The invalid codes and dates are synthetic test values.
    values = {
        "i94addr": ["99", None, "X1", "X2"],
        "i94res": [999, None, 7, 8],
        "visatype": ["888", None, "X1"],
        "arrdate": [20454, None, -1, -2],
        "depdate": [None, -1, -2],
    }
    rows = [arrival(**{column: value}) for column in values for value in values[column]]
    report_df = queries()["completeness_report"](
        spark, write_folder(tmp_path, arrivals=rows * 2)
    )
    assert collect_sorted(report_df.select("repeated_rows", "rec_saved")) == [
        (len(rows), len(rows))
    ]


def test_file_staged_by_single_task_has_multiple_row_groups(spark):
    hash_exprs = (f"xxhash64(id, {n}) AS value_{n}" for n in range(8))
    df = spark.range(0, 300_000, numPartitions=1).selectExpr("id", *hash_exprs)
    files = staging.stage_distinct(df, ["id"], "test").inputFiles()
    assert (
        max(pq.read_metadata(urlsplit(file).path).num_row_groups for file in files) > 1
    )
