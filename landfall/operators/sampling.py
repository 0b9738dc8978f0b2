"""Deterministic, exact-size random sampling that depends only on the data and the seed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.keys import COPIES, deduplicate_with_counts

BUCKETS = 1 << 16
MAX_SAMPLE_SIZE = 1_000_000


def simple_random_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    Rows are logically ordered by hash bucket and then by content, and positions are sampled from
    that ordering. Unlike ``rand()``, this does not depend on files, partitions or task retries;
    unlike keeping the lowest hashes, it samples duplicate rows independently. The first pass counts
    rows per bucket, and the second shuffles only the selected buckets.
    """
    if not 0 <= size <= MAX_SAMPLE_SIZE:
        raise ValueError(
            f"size must be 0..{MAX_SAMPLE_SIZE}, as the drawn positions are broadcast"
        )
    columns = df.columns
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)))

    bucket_counts = df.groupBy("_bucket").count().toArrow().sort_by("_bucket")
    buckets = bucket_counts["_bucket"].to_numpy()
    counts = bucket_counts["count"].to_numpy()
    total_rows = int(counts.sum())
    starts = counts.cumsum() - counts
    positions = np.random.default_rng(seed).choice(
        total_rows, min(size, total_rows), replace=False
    )
    bucket_idx = np.searchsorted(starts, positions, side="right") - 1
    offsets = pa.table(
        {"_bucket": buckets[bucket_idx], "_offset": positions - starts[bucket_idx]}
    )
    offsets = F.broadcast(df.sparkSession.createDataFrame(offsets))

    candidates_df = deduplicate_with_counts(df.join(offsets, "_bucket", "left_semi"))
    end_offset = F.sum(COPIES).over(Window.partitionBy("_bucket").orderBy(*columns))
    return (
        candidates_df.withColumn("_end", end_offset)
        .join(offsets, "_bucket")
        .filter(f"_offset >= _end - {COPIES} AND _offset < _end")
        .select(*columns)
    )
