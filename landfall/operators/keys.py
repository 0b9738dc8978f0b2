"""Deduplicate rows and resolve record versions by primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.model import SOURCE_FILE_COLUMN
from landfall.operators.joins import prepare_lookup
from landfall.runtime.scratch import materialize
from landfall.runtime.tasks import estimate_shuffle_partitions

COPIES = "copies"

# A key with more rows than this in one file is split across tasks.
HOT_KEY_THRESHOLD = 5_000


def distinct_keyed_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows with a non-null key.

    Rows are shuffled on all columns after a map-side combine, so neither a hot key nor a large
    group of duplicates causes skew.
    """
    return df.filter(F.isnotnull(key)).distinct()


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES))


def find_superseded_versions(df: DataFrame, key: str) -> DataFrame:
    """Return the (key, file) pairs whose key also appears in a later file.

    Each window partition has at most one row per file, however many rows share the key.
    """
    latest_file = F.max(SOURCE_FILE_COLUMN).over(Window.partitionBy(key))
    pairs_df = distinct_keyed_rows(df.select(key, SOURCE_FILE_COLUMN), key).withColumn(
        "_last", latest_file
    )
    return pairs_df.filter(f"{SOURCE_FILE_COLUMN} < _last").drop("_last")


def resent_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur in more than one file."""
    counts_df = (
        distinct_keyed_rows(df.select(key, SOURCE_FILE_COLUMN), key)
        .groupBy(key)
        .count()
    )
    return counts_df.filter("count > 1").select(key)


def get_file_versions(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Return the maximum attribute struct (``version``) and the row count per key and file."""
    return df.groupBy(key, SOURCE_FILE_COLUMN).agg(
        F.max(F.struct(*attributes)).alias("version"), F.count("*").alias("versions")
    )


def get_distinct_file_versions(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Compute :func:`get_file_versions` of :func:`distinct_keyed_rows` with one full-row shuffle.

    A key-only count detects hot keys. Only their rows are shuffled twice, once to deduplicate and
    once to aggregate.
    """
    df = df.filter(F.isnotnull(key))
    group_cols = [key, SOURCE_FILE_COLUMN]
    counts_df = (
        df.groupBy(*group_cols).count().filter(F.col("count") > HOT_KEY_THRESHOLD)
    )
    hot_keys_df = prepare_lookup(materialize(counts_df.select(*group_cols), "hot-keys"))
    non_skewed_df = df.join(hot_keys_df, group_cols, "left_anti").repartition(
        estimate_shuffle_partitions(df), *group_cols
    )
    skewed_df = df.join(hot_keys_df, group_cols, "left_semi")
    versions_df = get_file_versions(non_skewed_df.distinct(), key, attributes)
    return versions_df.union(get_file_versions(skewed_df.distinct(), key, attributes))
