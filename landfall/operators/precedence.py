"""Merge two sources of one dimension by precedence."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_placeholder(label: str, markers: Sequence[str]) -> Column:
    """Return whether the label contains any of the markers (case-sensitive)."""
    return reduce(
        operator.or_,
        (F.col(label).contains(marker) for marker in markers),
        F.lit(False),
    )


def merge_labels(
    primary_df: DataFrame,
    secondary_df: DataFrame,
    key: str,
    label: str,
    markers: Sequence[str],
) -> DataFrame:
    """Full outer join both sources, using the primary label unless it is null or a placeholder.

    If a key has several secondary labels, the maximum is used. A placeholder with no secondary
    label is kept. Other columns of ``primary_df`` pass through.
    """
    fallback_df = secondary_df.groupBy(key).agg(F.max(label).alias("_substitute"))
    valid_label = F.when(~is_placeholder(label, markers), F.col(label))
    merged_df = primary_df.join(fallback_df, key, "full_outer")
    merged_df = merged_df.withColumn(
        label, F.coalesce(valid_label, "_substitute", label)
    )
    return merged_df.drop("_substitute").distinct()
