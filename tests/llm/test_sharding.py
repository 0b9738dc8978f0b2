from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.llm.queries import shard_manifest
from landfall.llm.sharding import (
    Shard,
    assign_shards,
    build_regular_tree,
    compute_shard_id,
    write_shards,
)
from tests.comparison import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_colliding_columns

NUM_KEYS = 100_000


def count_shard_moves(spark, old_tree, new_tree):
    pairs = spark.range(NUM_KEYS).groupBy(
        compute_shard_id(F.col("id"), old_tree), compute_shard_id(F.col("id"), new_tree)
    )
    return {(old, new): count for old, new, count in pairs.count().collect()}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_adding_region_moves_only_its_proportional_share_of_keys(spark):
    move_counts = count_shard_moves(
        spark, build_regular_tree(24), build_regular_tree(25)
    )
    assert all(new in (old, 24) for old, new in move_counts)
    num_moved = sum(count for (_, new), count in move_counts.items() if new == 24)
    assert num_moved == pytest.approx(NUM_KEYS / 25, rel=0.06)


def test_increasing_shard_weight_moves_rows_only_into_subtrees_containing_it(spark):
    old_tree = build_regular_tree(24)
    new_tree = [
        replace(shard, weight=3.0) if shard.number == 5 else shard for shard in old_tree
    ]
    rows_per_shard = Counter()
    for (old, new), count in count_shard_moves(spark, old_tree, new_tree).items():
        rows_per_shard[new] += count
        if old != new:
            depth = next(
                d for d in (1, 2, 3) if old_tree[old].path[:d] != old_tree[new].path[:d]
            )
            assert old_tree[new].path[:depth] == old_tree[5].path[:depth]
    for shard in new_tree:
        assert rows_per_shard[shard.number] == pytest.approx(
            NUM_KEYS * shard.weight / 26, rel=0.07
        )


def test_slots_are_contiguous_for_hot_null_and_duplicate_keys(spark):
    ids = [*range(3000), *[7] * 1500, None, None]
    docs = with_colliding_columns(documents(spark, [None] * len(ids), ids))
    sharded_df = assign_shards(docs, build_regular_tree(5))
    assert sharded_df.columns == docs.columns
    rows = sharded_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(set(ids))
    assert_contiguous_slots(rows)
    assert collect_sorted(
        assign_shards(docs.repartition(3), build_regular_tree(5))
    ) == collect_sorted(sharded_df)


def test_written_shards_contain_all_rows(spark, tmp_path):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "long " * 400_000])
    tree = build_regular_tree(3)
    write_shards(docs, str(tmp_path / "shards"), tree)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df) == collect_sorted(
        assign_shards(docs, tree).drop("slot")
    )


def test_empty_input_returns_no_rows_and_zero_weight_tree_raises(spark):
    assert (
        collect_sorted(assign_shards(documents(spark, []), build_regular_tree(2))) == []
    )
    with pytest.raises(ValueError):
        compute_shard_id(F.lit(1), [Shard(0, "north", "a", weight=0)])


def test_manifest_describes_every_document(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in docs}
    rows = shard_manifest(spark, small_dir).collect()
    expected = [
        (id_, len(text) + 8, zlib.crc32(text), "key") for id_, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in rows
    )
    assert_contiguous_slots(rows)
