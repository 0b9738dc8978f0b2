"""Blocked Bloom filters stored as DataFrames, used to prefilter a large table before a shuffle.

A key sets ``NUM_HASHES`` bits within one 64-bit block, so a lookup is one broadcast join. Only
non-empty blocks are stored, up to ``MAX_BLOCKS``. An undersized filter has a higher false positive
rate, which costs time but does not affect results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.runtime.scratch import materialize

NUM_HASHES = 3
KEYS_PER_BLOCK = 2
MAX_BLOCKS = 1 << 22


def _compute_num_blocks(num_keys: int) -> int:
    """Return a power-of-two block count, so a large filter can be folded into a smaller one."""
    return 1 << (num_keys // KEYS_PER_BLOCK).bit_length()


def _block(key: Column, num_blocks: int) -> Column:
    return key.bitwiseAND(num_blocks - 1)


def _get_key_bits(key: Column) -> list[Column]:
    """Return the key's single-bit masks in its block, each derived from six of its high bits."""
    positions = (
        F.shiftrightunsigned(key, 58 - 6 * i).bitwiseAND(63) for i in range(NUM_HASHES)
    )
    one = F.lit(1).cast("bigint")
    return [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as ``block`` and ``bits`` columns. Keys must be non-null 64-bit hashes."""

    table: DataFrame
    blocks: int

    @classmethod
    def _from_bits(cls, set_bits: DataFrame, num_blocks: int) -> BloomFilter:
        by_block = set_bits.groupBy(_block(F.col("block"), num_blocks).alias("block"))
        return cls(
            materialize(by_block.agg(F.bit_or("bit").alias("bits")), "bloom"),
            num_blocks,
        )

    @staticmethod
    def _insertions(df: DataFrame, key: Column, num_blocks: int) -> DataFrame:
        bit = F.explode(F.array_distinct(F.array(*_get_key_bits(F.col("key")))))
        keys = df.select(key.alias("key"))
        return keys.select(
            _block(F.col("key"), num_blocks).alias("block"), bit.alias("bit")
        )

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
    ) -> BloomFilter:
        """Build a filter containing every key in ``df``."""
        num_blocks = _compute_num_blocks(df.count())
        return cls._from_bits(
            cls._insertions(df, key, num_blocks), min(num_blocks, max_blocks)
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
    ) -> BloomFilter:
        """Build a filter containing every duplicate key in ``df``.

        All keys are inserted into a counting Bloom filter, which stays distributed and so needs no
        size limit. The result keeps the bits that were set at least twice.
        """
        num_blocks = _compute_num_blocks(df.count())
        bit_counts = (
            cls._insertions(df, key, num_blocks).groupBy("block", "bit").count()
        )
        return cls._from_bits(
            bit_counts.filter("count > 1"), min(num_blocks, max_blocks)
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        keyed = df.select(F.struct("*").alias("row"), key.alias("key"))
        join_condition = _block(F.col("key"), self.blocks) == F.col("block")
        joined = keyed.join(F.broadcast(self.table), join_condition, "left")
        key_mask = reduce(
            lambda acc, bit: acc.bitwiseOR(bit), _get_key_bits(F.col("key"))
        )
        may_match = F.col("bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
        return joined.filter(may_match).select("row.*"), joined.filter(
            ~may_match
        ).select("row.*")
