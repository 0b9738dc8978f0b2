"""Exact stream deduplication with no limit on how late duplicates can arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires update mode.

    The state store tracks the first and last batch each row appeared in, so a batch costs one
    state lookup per input row. Batches are identified by their timestamps, which are stable on
    replay. ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation combines them before the shuffle.
    """
    grouped = df.withColumn("_batch", F.current_timestamp()).groupBy(*df.columns)
    batch_range_df = grouped.agg(
        F.min("_batch").alias("_first"), F.max("_batch").alias("_last")
    )
    return batch_range_df.filter("_first = _last").select(*df.columns)
