"""Tests for shuffle volume, output size and per-task input size."""

from __future__ import annotations

import gzip
from contextlib import ExitStack
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from landfall.operators import keys
from landfall.plain_sql import load_plain_sql
from landfall.plans.load import open_loader
from landfall.plans.maintenance import refresh_and_verify
from landfall.registry import queries
from landfall.runtime import tasks
from landfall.runtime.scratch import materialize
from landfall.runtime.session import settings
from landfall.sources.export import export_deliveries
from landfall.sources.tables import read_table
from landfall.warehouse import compaction
from landfall.warehouse.table import gather_scattered
from tests.comparison import assert_matches_sql, data_files, collect_sorted
from tests.made_up import AUGUST, JANUARY, arrival, write_folder

ROWS = [
    *(arrival(cicid=n, source_file=(JANUARY, AUGUST)[n % 2]) for n in range(200)),
    arrival(cicid=200, i94port="WEB"),
    arrival(cicid=201, i94yr=None),
]


class RecordedWrite(NamedTuple):
    path: str
    plan: str
    split_bytes: str


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data_dir(tmp_path):
    return write_folder(tmp_path / "data", arrivals=ROWS)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def writes(spark, monkeypatch) -> list[RecordedWrite]:
    """Record the path, physical plan and split size of every write in the test."""
    recorded_writes = []

    def make_spy(method):
        def write(writer, path, **options):
            recorded_writes.append(
                RecordedWrite(
                    path,
                    get_executed_plan(writer._df),
                    spark.conf.get(tasks.SPLIT_SETTING),
                )
            )
            method(writer, path, **options)

        return write

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    return recorded_writes


def assert_small_splits(writes: list[RecordedWrite], path_fragment: str) -> None:
    assert {write.split_bytes for write in writes if path_fragment in write.path} == {
        str(tasks.TASK_BYTES)
    }


def test_overlapping_bounded_task_contexts_keep_limits_and_restore_config(spark):
    original_split_size = spark.conf.get(tasks.SPLIT_SETTING)
    with settings(spark, {tasks.ADVISORY_SETTING: "1k"}), ExitStack() as outer_stack:
        outer_stack.enter_context(tasks.bounded_tasks(spark))
        with tasks.bounded_tasks(spark):
            outer_stack.close()
            assert spark.conf.get(tasks.SPLIT_SETTING) == str(tasks.TASK_BYTES)
            assert spark.conf.get(tasks.ADVISORY_SETTING) == "1k"
    assert spark.conf.get(tasks.SPLIT_SETTING) == original_split_size


def test_only_sparse_partitions_are_repartitioned(spark):
    df = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "if(id % 100 > 0, 1, NULL) AS month"
    )
    partition_counts_df = (
        gather_scattered(df, ["month"]).groupBy("month", F.spark_partition_id()).count()
    )
    assert collect_sorted(partition_counts_df.select("month", "count")) == [
        (None, 400),
        *[(1, 9900)] * 4,
    ]


def test_refresh_uses_small_splits_and_omits_unknown_codes_from_key_snapshot(
    spark, tmp_path, writes
):
    rows = [arrival(cicid=n, i94addr=f"street {n}") for n in range(100)]
    loader = open_loader(spark, write_folder(tmp_path, arrivals=rows))
    loader.run()
    assert refresh_and_verify(loader.warehouse, loader.dimensions).collect() == []
    assert_small_splits(writes, "landfall-conformed")
    assert_small_splits(writes, "i94records")
    (old_keys_path,) = (write.path for write in writes if "old-keys" in write.path)
    assert spark.read.parquet(old_keys_path).count() == 5


def test_rekeyed_rows_are_written_without_rebalance(spark, data_dir, writes):
    assert queries()["late_member_rekey"](spark, data_dir).count() == 1
    _, rewrite = (write for write in writes if write.path.endswith("i94records"))
    assert "FileScan json" in rewrite.plan and "REBALANCE" not in rewrite.plan


@pytest.mark.parametrize("small_bytes, large_months", [(0, 2), (5_000, 1)])
def test_large_months_are_compacted_without_shuffle_or_sort(
    spark, data_dir, writes, monkeypatch, small_bytes, large_months
):
    monkeypatch.setattr(compaction, "SMALL_MONTH_JSON_BYTES", small_bytes)
    loader = open_loader(spark, data_dir)
    loader.load_fact()
    report_df = compaction.compact_fact(loader.warehouse).select(
        "i94yr", "rows_after", "files_after"
    )
    assert collect_sorted(report_df) == [(None, 1, 1), (2016, 201, 1)]
    plans = [write.plan for write in writes if "/i94yr=" in write.path]
    assert len(plans) == large_months
    assert not any("Exchange" in plan or "Sort" in plan for plan in plans)
    assert_matches_sql(
        loader.warehouse.read_fact(), load_plain_sql(queries()["star_load"]), data_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "file_reload",
        "saved_quality_read",
        "star_load",
        "stream_star_load",
        "completeness_report",
        "calendar_integrity_check",
        "saved_month_read",
        "star_integrity_check",
        "dimension_changes",
        "load_restart",
        "new_files_load",
    ],
)
def test_fact_table_is_written_compressed_with_small_splits(
    spark, data_dir, out, writes, name
):
    queries()[name](spark, data_dir, str(out))
    compressed = [
        (out / "i94records" / file).read_bytes()
        for file in data_files(out / "i94records")
    ]
    decompressed = b"".join(map(gzip.decompress, compressed))
    assert (
        decompressed.count(b"cicid") == len(ROWS)
        and sum(map(len, compressed)) < len(decompressed) / 5
    )
    assert_small_splits(writes, "i94records")


def test_reload_finds_stale_partitions_without_joining_every_row(
    spark, data_dir, writes
):
    loader = open_loader(spark, data_dir)
    loader.load_fact()
    loader.load_fact([AUGUST])
    (anti_join_plan,) = (write.plan for write in writes if "LeftAnti" in write.plan)
    assert "HashAggregate" in anti_join_plan.partition("FileScan binaryFile")[2]


def test_skew_handling_preserves_file_versions(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 100, 1)) AS k",
        "nullif(id % 7, 0) AS value",
        "if(id < 300, 'b', 'a') AS source_file",
    )
    df = materialize(df, "test")
    expected_df = keys.get_file_versions(
        keys.distinct_keyed_rows(df, "k"), "k", ["value"]
    )
    actual_df = keys.get_distinct_file_versions(df, "k", ["value"])
    columns = "k", "source_file", "version.value", "versions"
    assert collect_sorted(actual_df.select(*columns)) == collect_sorted(
        expected_df.select(*columns)
    )


def test_upsert_sorts_only_after_shuffle(spark, data_dir, writes):
    assert (
        get_executed_plan(queries()["fact_upsert"](spark, data_dir)).count("Sort [")
        == 1
    )
    assert_small_splits(writes, "landfall-changes")


def test_session_read_parallelism_scales_with_data_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_BYTES", 2_000)
    query = queries()["stream_entry_sessions"]
    with settings(spark, {tasks.SHUFFLE_SETTING: "1"}):
        sessions_df = query(spark, data_dir)
        assert (
            "Aggregate" not in get_executed_plan(sessions_df).partition("Exchange")[2]
        )
        assert sessions_df.rdd.getNumPartitions() > 1
    assert_matches_sql(sessions_df, load_plain_sql(query), data_dir)


def test_delivery_export_uses_small_splits(spark, data_dir, out, writes):
    export_deliveries(read_table(spark, data_dir, "arrivals"), str(out), "parquet")
    assert_small_splits(writes, ".export-")


@pytest.mark.parametrize("name", ["column_profile", "delivery_drift"])
def test_value_counts_use_small_splits(spark, data_dir, writes, name):
    assert "_integer" not in get_executed_plan(queries()[name](spark, data_dir))
    assert_small_splits(writes, "landfall-")


def test_replay_writes_input_batches_with_small_splits(spark, data_dir, writes):
    queries()["stream_quality_monitor"](spark, data_dir)
    assert_small_splits(writes, "landfall-drops")


def test_restart_counts_ids_with_small_splits(spark, data_dir, writes):
    assert "cicid" not in get_executed_plan(queries()["load_restart"](spark, data_dir))
    assert_small_splits(writes, "landfall-months")


def test_replay_writes_input_batches_without_sorting(spark, data_dir, monkeypatch):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_limit = spark.conf.get(config_key)
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if "landfall-drops" in path:
            writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    query = queries()["stream_quality_monitor"]
    assert_matches_sql(query(spark, data_dir), load_plain_sql(query), data_dir)
    # Spark falls back to sorting a task's remaining rows once it hits the concurrent writer limit.
    assert min(writer_limits) > 3
    assert spark.conf.get(config_key) == original_limit
