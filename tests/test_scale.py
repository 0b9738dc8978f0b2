"""Tests for physical plan properties that determine scalability on a cluster."""

from __future__ import annotations

import re
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from landfall.arrivals import PORTS
from landfall.marts.arrivals import arrivals_by_port
from landfall.operators.conform import conform
from landfall.operators.joins import BROADCAST_SETTING
from landfall.plain_sql import load_plain_sql
from landfall.plans.load import open_loader
from landfall.registry import queries
from landfall.runtime.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from landfall.runtime.session import settings
from landfall.sources.dataset import open_arrivals
from landfall.sources.deliveries import DeliveryTable
from tests.comparison import assert_matches_sql, collect_sorted
from tests.made_up import arrival, write_folder

# Simulate large inputs: disable broadcast joins and trigger skew handling at a few kilobytes.
LARGE_SCALE_SETTINGS = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def lopsided(spark, odd_dir):
    """Return skewed arrivals: a third share one ID and port, but all rows are distinct."""
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS cicid",
        "if(id % 3 = 0, 'AAA', string(id)) AS i94port",
        "xxhash64(id) AS admnum",
        "if(id < 3, 'b', 'a') AS source_file",
    )
    deliveries = DeliveryTable(materialize(df, "test"))
    return replace(open_arrivals(spark, odd_dir), deliveries=deliveries)


def test_conform_avoids_fact_shuffle_and_python_udfs(spark, small_dir):
    dataset = open_arrivals(spark, small_dir)
    plan = get_executed_plan(conform(dataset.rows(), dataset.star, dataset.dimensions))
    assert plan.count("BroadcastHashJoin") == 6
    assert not re.search(
        r"SortMergeJoin|Python|hashpartitioning\((cicid|coalesce)", plan
    )


def test_dimension_too_large_to_broadcast_uses_skew_join(spark, lopsided):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_final_plan(lopsided.keyed(PORTS))
    assert "Broadcast" not in plan and "skew=true" in plan


def test_version_comparison_uses_skew_join_for_hot_key(spark, lopsided):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_final_plan(lopsided.current_records())
        assert "skew=true" in get_final_plan(
            queries()["record_revisions"](spark, lopsided)
        )


@pytest.mark.parametrize(
    "name", ["labelled_arrivals", "csv_parse_by_header", "admission_linkage"]
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_dir, name):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_matches_sql(
            queries()[name](spark, odd_dir), load_plain_sql(queries()[name]), odd_dir
        )


def test_admission_linkage_handles_long_chain_and_large_star_graph(spark, tmp_path):
    chain_edges = [
        (cicid, cicid + offset) for cicid in range(1, 3000) for offset in (0, 1)
    ]
    star_edges = [
        (cicid, admnum) for cicid in range(10_000, 30_000) for admnum in (cicid, 99_999)
    ]
    rows = [
        arrival(cicid=cicid, admnum=admnum)
        for cicid, admnum in chain_edges + star_edges
    ]
    linked_df = queries()["admission_linkage"](
        spark, write_folder(tmp_path, arrivals=rows)
    )
    visitors_df = linked_df.groupBy("visitor_id", "number_count", "entry_count").count()
    assert collect_sorted(visitors_df) == [
        (1, 3000, 2999, 3000),
        (10_000, 20_001, 20_000, 20_001),
    ]


def test_stay_marts_reuse_materialized_current_records(spark, odd_dir):
    overstay_rates = queries()["overstay_rates"]
    mart_df = overstay_rates(spark, open_arrivals(spark, odd_dir).with_current_saved())
    assert "cicid" not in get_executed_plan(mart_df)
    assert_matches_sql(mart_df, load_plain_sql(overstay_rates), odd_dir)


def test_duplicate_insensitive_query_uses_column_pruning_and_predicate_pushdown(
    spark, small_dir
):
    plan = get_executed_plan(queries()["repeat_entry_gaps"](spark, small_dir))
    assert (
        "ReadSchema: struct<cicid:bigint,arrdate:double,depdate:double,admnum:bigint>"
        in plan
    )
    assert "GreaterThan(admnum,0)" in plan


def test_examples_are_limited_before_the_shuffle(spark, small_dir):
    plan = get_executed_plan(queries()["invalid_value_sample"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_marts_read_warehouse_without_deduplicating(spark, odd_dir):
    loader = open_loader(spark, odd_dir)
    loader.run()
    mart_df = arrivals_by_port(spark, loader.warehouse)
    assert "cicid" not in get_executed_plan(mart_df)
    assert_matches_sql(mart_df, load_plain_sql(arrivals_by_port), odd_dir)


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    def write_scratch_file() -> Path:
        return Path(urlsplit(materialize(spark.range(3), "test").inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_path = write_scratch_file()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scoped_path.is_relative_to(urlsplit(checkpoint_dir).path)
    assert unscoped_path.exists() and not scoped_path.exists()
