from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from landfall.llm.prefix_sums import with_rank, with_prefix_sum
from landfall.runtime.scratch import materialize
from landfall.runtime.session import settings
from tests.comparison import make_df

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_prefix_sum_accumulates_per_group_in_sort_key_order(spark):
    rng = random.Random(0)
    sort_keys = [
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(3000)),
    ]
    rows = [
        (sort_key, rng.choice(["a", None]), rng.randrange(9))
        for sort_key in sorted(sort_keys)
    ]
    totals, expected = Counter(), []
    for sort_key, group, amount in rows:
        expected.append((sort_key, group, amount, totals[group]))
        totals[group] += amount

    df = make_df(spark, "draw bigint, group string, amount bigint", rows)
    result_df = with_prefix_sum(df, "group", "draw", F.col("amount"), "before")
    assert sorted(map(tuple, result_df.collect())) == expected


def test_skewed_keys_are_ranked_in_order_across_many_partitions(spark):
    # Small sort keys all fall into one bucket: two hot keys, with other rows before, between and after.
    sort_key_expr = """CASE WHEN id % 3 = 0 THEN 10 WHEN id % 10 = 1 THEN 20
        WHEN id % 100 = 2 THEN id % 31 ELSE xxhash64(id) END"""
    df = spark.range(60_000).selectExpr(
        "id % 2 AS group", f"{sort_key_expr} AS draw", "id AS serial"
    )
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        ranked_df = with_rank(
            materialize(df, "test"), "group", "draw", "serial", "rank"
        )
        assert ranked_df.columns == [*df.columns, "rank"]
        actual = sorted(
            ranked_df.select("group", "rank", "draw", F.spark_partition_id()).collect()
        )

    assert [row[:2] for row in actual] == [
        divmod(index, 30_000) for index in range(60_000)
    ]
    assert actual == sorted(actual, key=lambda row: (row.group, row.draw))
    rows_per_partition = Counter(
        partition_id for *_, sort_key, partition_id in actual if sort_key == 10
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 5
