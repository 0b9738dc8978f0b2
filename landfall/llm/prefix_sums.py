"""Prefix sums and ranks within groups that may be too large for a single task.

Each group is split into buckets that are contiguous in its sort order. A row's prefix sum is its
bucket's offset, computed by a window over the bucket totals, plus its prefix sum within the bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.sampling import uniform
from landfall.runtime.scratch import materialize

MIN_BUCKETS = 1024


def _exclusive_prefix_sum(
    value: Column, group_col: str, order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(group_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _with_bucketed_prefix_sum(
    df: DataFrame,
    group: Column,
    bucket: Column,
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    # Wrapping the group in a struct makes the join key null-safe.
    df = df.withColumn("_cell", F.struct(group.alias("group"), bucket.alias("number")))
    bucket_totals = df.groupBy("_cell").agg(F.sum(value).alias("total"))
    offset = _exclusive_prefix_sum(F.col("total"), "_cell.group", ["_cell.number"])
    return (
        df.join(bucket_totals.select("_cell", offset.alias("_start")), "_cell")
        .withColumn(
            output_col,
            F.col("_start") + _exclusive_prefix_sum(value, "_cell", order_cols),
        )
        .drop("_cell", "_start")
    )


def _compute_num_buckets(df: DataFrame) -> int:
    return max(MIN_BUCKETS, math.isqrt(df.count()))


def _hash_to_bucket(hash_col: str, num_buckets: int) -> Column:
    return F.floor(uniform(F.col(hash_col)) * num_buckets)


def with_prefix_sum(
    df: DataFrame, group_col: str, hash_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, ordered by ``hash_col``.

    ``hash_col`` must be a 64-bit hash that is unique within each group. ``df`` is scanned three
    times, so it should be materialized. Both the bucket size and the number of buckets per group
    grow at most as the square root of the row count.
    """
    return _with_bucketed_prefix_sum(
        df,
        F.col(group_col),
        _hash_to_bucket(hash_col, _compute_num_buckets(df)),
        [hash_col],
        value,
        output_col,
    )


def with_rank(
    df: DataFrame, group_col: str, hash_col: str, row_id_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based rank within each group, ordered by the non-unique 64-bit ``hash_col``.

    ``df`` must be materialized, with a unique number in ``row_id_col``. Rows with the same hash get
    consecutive ranks. Hot keys that would overflow a bucket are salted into their own buckets.
    There are at most about as many hot keys as buckets, which bounds the broadcast table's size.
    """
    num_buckets = _compute_num_buckets(df)
    bucket_id = _hash_to_bucket(hash_col, num_buckets).alias("_number")
    salt_counts = F.struct(hash_col, F.ceil(F.col("count") / num_buckets))
    hot_keys = df.groupBy(hash_col).count().filter(F.col("count") > num_buckets)
    hot_keys = hot_keys.groupBy(bucket_id).agg(
        F.map_from_entries(F.collect_list(salt_counts)).alias("_parts")
    )
    df = df.select("*", bucket_id).join(F.broadcast(hot_keys), "_number", "left")

    num_hot_keys_before = F.array_size(
        F.filter(F.map_keys("_parts"), lambda hot_key: hot_key < F.col(hash_col))
    )
    salt = F.pmod(F.xxhash64(row_id_col), F.try_element_at("_parts", hash_col))
    # A null salt sorts first, so unsalted rows that precede a hot key stay ahead of it.
    bucket = F.struct(
        "_number", num_hot_keys_before.alias("passed"), salt.alias("part")
    )
    return _with_bucketed_prefix_sum(
        df, F.col(group_col), bucket, [hash_col, row_id_col], F.lit(1), output_col
    ).drop(*hot_keys.columns)


def with_position(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number, ordered by ``order_cols``."""
    partitioned = df.repartitionByRange(*order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    return _with_bucketed_prefix_sum(
        partitioned, F.lit(0), F.col("_range"), order_cols, F.lit(1), output_col
    ).drop("_range")
