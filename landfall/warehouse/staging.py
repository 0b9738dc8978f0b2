"""Stage and deduplicate a load's rows, shuffling only the potential duplicates.

Duplicate rows share a key, so counting key hashes finds every candidate. Only the candidates are
shuffled and compared in full. Hash collisions or an undersized Bloom filter add false positives
but do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.keys import COPIES, deduplicate_with_counts
from landfall.runtime.scratch import materialize, new_scratch_path
from landfall.runtime.tasks import TASK_BYTES, bounded_tasks
from landfall.warehouse.table import Table

# Maximum number of 64-bit blocks in the broadcast Bloom filter of duplicate hashes. Each hash sets
# three bits in one block.
FILTER_BLOCKS = 1 << 20
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
)

# A non-splittable file is staged by a single task. Small row groups allow parallel reads downstream.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(TASK_BYTES // 2)}


def _split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into potential duplicates and rows whose key is known to be unique."""
    hashed_df = rows.withColumn("_hash", F.xxhash64(*key))
    block_index = F.pmod("_hash", F.lit(FILTER_BLOCKS))
    duplicate_hashes_df = hashed_df.groupBy("_hash").count().filter("count > 1")
    bloom_df = duplicate_hashes_df.groupBy(block_index.alias("_block")).agg(
        F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits")
    )
    bloom_df = F.broadcast(materialize(bloom_df, "repeated-keys"))
    joined_df = hashed_df.join(bloom_df, block_index == F.col("_block"), "left")
    is_candidate = F.expr(f"(~_bits & ({_BLOOM_MASK_SQL})) <=> 0")
    temp_cols = ("_hash", *bloom_df.columns)
    return joined_df.filter(is_candidate).drop(*temp_cols), joined_df.filter(
        ~is_candidate
    ).drop(*temp_cols)


def stage_distinct(
    rows: DataFrame, key: Sequence[str], scratch_label: str
) -> DataFrame:
    """Stage ``rows`` in scratch tables and return the distinct rows with occurrence counts.

    The result matches :func:`deduplicate_with_counts`, and the input is evaluated only once. The
    ``key`` columns may contain duplicates or nulls; the fewer there are, the less data is shuffled.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, scratch_label)
    staging_table = Table(
        spark, path, dict(rows.dtypes), "parquet", options=_SMALL_ROW_GROUPS
    )
    with bounded_tasks(spark, rows):
        staging_table.create(rows)
        candidates_df, unique_df = _split_duplicate_candidates(
            staging_table.read(), key
        )
        deduplicated_df = materialize(
            deduplicate_with_counts(candidates_df), scratch_label
        )
    return unique_df.withColumn(COPIES, F.lit(1).cast("bigint")).unionByName(
        deduplicated_df
    )
