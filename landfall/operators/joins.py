"""Helpers for joining a large table to a lookup table on potentially skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.runtime import filesystem

BROADCAST_SETTING = "spark.landfall.broadcastFileBytes"
BROADCAST_FILE_BYTES = 8 << 20


def isolate_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance the small input or output of a shuffle join so that hot keys can be split.

    Adaptive query execution splits a skewed partition only if the join's shuffles are not shared.
    An aggregation on the join key, before or after, would share them and disable skew handling.
    """
    return df.hint("rebalance")


def prepare_lookup(lookup_df: DataFrame) -> DataFrame:
    """Broadcast ``lookup_df`` if its input files are small, otherwise prepare it for a skew join.

    The lookup must only filter or aggregate its input files, or their size is not an upper bound.
    """
    spark = lookup_df.sparkSession
    max_bytes = int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_FILE_BYTES)))
    files = lookup_df.inputFiles()
    if files and filesystem.is_within_size_limit(spark, files, max_bytes):
        return F.broadcast(lookup_df)
    return isolate_for_skew_join(lookup_df)


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join on shared column names, treating null keys as equal."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(aliases), F.expr(join_condition), how
    )
    if how == "full_outer":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())
