"""Exact text deduplication in two passes, using only a Bloom filter and built-in functions.

Texts are duplicates if they are identical after removing whitespace; null is treated as empty. The
first pass builds a filter of hashes that may occur more than once. The second shuffles only the rows
that match the filter and compares them by SHA-256. All other rows bypass the shuffle.

Among duplicates, the longest text in code points is kept, with ties broken by smallest id (nulls
last). If rows tie on both, exactly one is kept. Duplicates are aggregated map-side, so even a text
that makes up a third of the table reaches a task at most once per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.bloom import MAX_BLOCKS, BloomFilter
from landfall.llm.texts import WHITESPACE
from landfall.runtime.scratch import materialize


def _normalize_whitespace(text: str) -> Column:
    stripped = F.coalesce(text, F.lit(""))
    for char in WHITESPACE:
        stripped = F.replace(stripped, F.lit(char))
    return stripped


def _dedup_priority(doc_id: str, text: str) -> Column:
    """Return a sort key that is smallest for the row to keep."""
    return F.struct(
        (-F.coalesce(F.length(text), F.lit(0))).alias("shortness"),
        F.isnull(doc_id).alias("lacks_id"),
        F.col(doc_id).alias("id"),
    )


def mark_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``keep_id`` is the id of the row kept from the duplicate group, and the hash is computed with
    whitespace removed. Texts are read once; both passes run on their hashes. Other columns are
    ignored, and empty input produces an empty result.
    """
    hashes = docs.select(
        F.sha2(_normalize_whitespace(text), 256).alias("text_sha256"),
        _dedup_priority(doc_id, text)
        .withField("row", F.monotonically_increasing_id())
        .alias("own"),
    )
    hashes = materialize(hashes, "text-hashes")
    key = F.xxhash64("text_sha256")
    candidates, unique = BloomFilter.of_repeats(hashes, key, max_blocks).split(
        hashes, key
    )

    groups = candidates.groupBy("text_sha256").agg(
        F.min("own").alias("best"), F.count("*").alias("group_size")
    )
    # Materialise the groups so the join has its own shuffles, which lets Spark split skewed keys.
    marked_candidates = candidates.join(
        materialize(groups, "equal-texts"), "text_sha256"
    )
    marked_unique = unique.withColumns(
        {"best": F.col("own"), "group_size": F.lit(1).cast("bigint")}
    )
    return marked_candidates.unionByName(marked_unique).select(
        F.col("own.id").alias(doc_id),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("own.row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return the deduplicated rows, preserving all input columns regardless of their names.

    The input is scanned three times rather than copied, and only candidate duplicates are shuffled.
    """
    key = F.xxhash64(_normalize_whitespace(text))
    candidates, unique = BloomFilter.of_repeats(docs, key, max_blocks).split(docs, key)
    ranked = candidates.select(
        F.sha2(_normalize_whitespace(text), 256).alias("text_sha256"),
        _dedup_priority(doc_id, text).alias("precedence"),
        F.struct("*").alias("row"),
    )
    deduplicated = ranked.groupBy("text_sha256").agg(
        F.min_by("row", "precedence").alias("row")
    )
    return unique.union(deduplicated.select("row.*"))
