"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one node.
2. Prefix filtering (Chaudhuri et al., 2006) assigns the nodes to blocks: two similar sets must
   share one of their rarest shingles. Most sets share none of these and are pruned.
3. Blocks are split into tiles of bounded size, and a signature tree finds the links in each tile.
4. Connected components over the links give the groups.

Counting links requires enumerating them all, but finding the groups needs far fewer. In that case,
each chunk of a block is first compared only with itself and adjacent chunks. The block's largest
resulting component is not compared with itself again, so the cost of a large cluster of
near-duplicates is linear in its size.

A document's set holds its distinct ``width``-word n-grams, with A-Z lowercased; a shorter text is
one shingle. A null text or one without words has the empty set and matches nothing. Shingles are
compared by 64-bit hashes. Ids only label the results, so they may be null or duplicated, and
duplicate rows are linked to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.bloom import BloomFilter
from landfall.llm.links import TILE_LINKS_SCHEMA, ContentNodes, summarise_tile
from landfall.llm.signature_tree import SignatureTree
from landfall.llm.texts import (
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    map_texts,
    find_runs,
    hash_uint64,
    split_words,
    struct_array,
)
from landfall.operators.graph import connected_components
from landfall.operators.joins import null_safe_join, isolate_for_skew_join
from landfall.runtime.scratch import materialize

POSTINGS_PER_BUCKET = 1 << 18
POSTING_BATCH_SIZE = 1 << 20
CHUNK_SHINGLES = 1 << 19

SHINGLE_SET_TYPE = "struct<size: bigint, digest: binary, shingles: array<bigint>>"
POSTINGS_SCHEMA = "bucket bigint, shingles array<bigint>, nodes array<bigint>"

# The chunks of its block that a chunk is compared with: all, or itself and its ring neighbours.
ALL_CHUNKS_SQL = "sequence(0, chunks - 1)"
ADJACENT_CHUNKS_SQL = (
    "array_distinct(array(pmod(chunk - 1, chunks), chunk, pmod(chunk + 1, chunks)))"
)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than `width` words still forms a shingle.
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * np.int64(width)] = words.hashes
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes = hash_uint64(hashes + padded[shift : shift + len(hashes)])

    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    offsets = lengths_to_offsets(counts)
    skipped = (lengths_to_offsets(words.lengths + width) - offsets)[:-1]
    hashes = hashes[np.arange(offsets[-1]) + np.repeat(skipped, counts)].view(np.int64)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    text_indices = lengths_to_run_ids(counts)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def prefix_length(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return one more than the number of a set's shingles that a similar set can be missing."""
    return size * (1 - threshold).numerator // threshold.denominator + 1


def _build_shingle_structs(
    texts: pa.Array, width: int, threshold: Fraction, share: Fraction
) -> pa.Array:
    """Build a ``SHINGLE_SET_TYPE`` struct per text.

    Only shingles in the lowest ``share`` of the hash range are listed. If those are fewer than the
    prefix length, the next smallest hashes are added to reach it.
    """
    hashes, sizes = compute_shingle_sets(texts, width)
    offsets = lengths_to_offsets(sizes)
    text_indices = lengths_to_run_ids(sizes)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end]) if start < end else None
        for start, end in pairwise(offsets)
    ]
    prefix_ends = offsets[:-1] + prefix_length(sizes, threshold)
    is_listed = (hashes < int(share * 2**64) - 2**63) | (
        np.arange(len(hashes)) < prefix_ends[text_indices]
    )
    shingles = list_array(
        hashes[is_listed], np.bincount(text_indices[is_listed], minlength=len(texts))
    )
    return struct_array(
        size=sizes, digest=pa.array(digests, pa.binary()), shingles=shingles
    )


def _partition_postings(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition (shingle, node) postings by shingle into ``POSTINGS_SCHEMA`` rows.

    Two postings in a bucket are enough to detect a shared shingle. Its remaining postings, if there
    are at least two, are salted into an arbitrary bucket, where they are still detected as shared.
    This avoids skew from frequent shingles.
    """
    for batch in batches:
        all_shingles = batch["shingles"].flatten().to_numpy()
        all_nodes = np.repeat(batch["node"], pc.list_value_length(batch["shingles"]))
        for start in range(0, len(all_shingles), POSTING_BATCH_SIZE):
            order = start + np.argsort(all_shingles[start : start + POSTING_BATCH_SIZE])
            shingles = all_shingles[order]
            nodes = all_nodes[order]
            run_starts, lengths = find_runs(shingles)
            first_indices = np.repeat(run_starts, lengths)
            needs_salt = (np.arange(len(order)) >= first_indices + 2) & np.repeat(
                lengths >= 4, lengths
            )
            salted = (shingles + needs_salt * (nodes[first_indices] + 1)).view(
                np.uint64
            )
            bucket_ids = (hash_uint64(salted) % buckets).astype(
                np.min_scalar_type(buckets)
            )

            order = np.argsort(bucket_ids, kind="stable")
            run_starts, lengths = find_runs(bucket_ids[order])
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[run_starts]].astype(np.int64),
                    "shingles": list_array(shingles[order], lengths),
                    "nodes": list_array(nodes[order], lengths),
                }
            )


def _filter_shared_postings(bucket: pa.Table) -> pa.Table:
    shingles, nodes = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("shingles", "nodes")
    )
    order = np.argsort(shingles)
    _, lengths = find_runs(shingles[order])
    shared_indices = order[np.repeat(lengths > 1, lengths)]
    return pa.table(
        {"shingle": shingles[shared_indices], "node": nodes[shared_indices]}
    )


def _assign_chunks(members: DataFrame) -> DataFrame:
    """Return a row per node and ``block``, with its ``chunk`` and earlier blocks as ``tags``."""
    assignments = members.selectExpr(
        "*", "posexplode(blocks) AS (earlier, this)"
    ).selectExpr(
        "*",
        "this.*",
        "pmod(xxhash64(node), this.chunks) AS chunk",
        "slice(blocks.block, 1, earlier) AS tags",
    )
    return assignments.drop("blocks", "earlier", "this")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles are at least ``threshold`` similar.

    A tile compares at most two chunks of about ``chunk_rows`` sets each.
    """

    width: int = 5
    threshold: float = 0.8
    chunk_rows: int = 1024
    doc_id: str = "doc_id"
    text: str = "text"

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``.

        ``component_id`` is the smallest id in the row's connected component. Other columns are
        ignored; an empty input gives an empty result.
        """
        return self._connected(docs).select(
            F.col("id").alias(self.doc_id),
            F.col("size").alias("n_shingles"),
            "component_id",
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Like :meth:`components`, but add ``n_links``, the number of directly linked rows.

        Counting links takes time proportional to the number of pairs of distinct texts in a group.
        """
        contents, members = self._blocked(docs)
        links = self._compare_tiles(
            _assign_chunks(self._with_sets(members, docs)), ALL_CHUNKS_SQL
        )
        return contents.grouped(links).select(
            F.col("id").alias(self.doc_id),
            F.col("size").alias("n_shingles"),
            "component_id",
            "n_links",
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id (nulls last) in each group, with all its columns.

        Rows without links pass through without a shuffle.
        """
        linked = (
            self._connected(docs).filter("is_linked").select("id", "origin", "group")
        )
        linked = materialize(linked.distinct(), "linked-rows")
        candidates, non_candidates = BloomFilter.of(linked, F.col("origin")).split(
            docs, self._origin
        )
        candidates = candidates.select(
            F.struct("*").alias("row"),
            F.col(self.doc_id).alias("id"),
            self._origin.alias("origin"),
        )
        false_positives = null_safe_join(
            candidates, linked, ["origin", "id"], "left_anti"
        )
        representatives = (
            null_safe_join(candidates, linked, ["origin", "id"])
            .groupBy("group")
            .agg(F.min_by("row", F.struct(F.isnull("id"), "id")).alias("row"))
        )
        return non_candidates.union(false_positives.select("row.*")).union(
            representatives.select("row.*")
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _origin(self) -> Column:
        """A hash of the id and text, used to identify a row in a later scan."""
        return F.xxhash64(self.doc_id, self.text)

    def _shingle_set(self, share: Fraction) -> Column:
        build_structs = partial(
            _build_shingle_structs,
            width=self.width,
            threshold=self._fraction,
            share=share,
        )
        return map_texts(build_structs, SHINGLE_SET_TYPE, F.col(self.text)).alias("set")

    def _chunks(self, num_nodes: Column, num_shingles: Column) -> Column:
        """Return the number of chunks needed for the given node and total shingle counts."""
        return F.ceil(
            F.greatest(num_nodes / self.chunk_rows, num_shingles / CHUNK_SHINGLES)
        )

    def _connected(self, docs: DataFrame) -> DataFrame:
        contents, members = self._blocked(docs)
        links = self._compare_tiles(
            _assign_chunks(self._with_sets(members, docs)), ADJACENT_CHUNKS_SQL
        )
        components = connected_components(links, "node", "root")
        unresolved = self._unsettled_seats(members, components)
        if not unresolved.isEmpty():
            links = self._compare_tiles(
                self._with_sets(unresolved, docs), ALL_CHUNKS_SQL
            )
            links = links.select("node", "root").union(components)
            components = connected_components(links, "node", "root")
        return contents.labelled(components)

    def _blocked(self, docs: DataFrame) -> tuple[ContentNodes, DataFrame]:
        # Prefixes are chosen from twice as many shingles as they hold, so they avoid boilerplate.
        shingled = docs.select(
            F.col(self.doc_id).alias("id"),
            self._origin.alias("origin"),
            self._shingle_set(share=2 * (1 - self._fraction)),
        )
        num_listed = F.size("set.shingles").alias("listed")
        contents = ContentNodes.of(shingled.select("id", "origin", "set.*", num_listed))
        return contents, self._members(contents, self._shared_postings(contents))

    @staticmethod
    def _shared_postings(contents: ContentNodes) -> DataFrame:
        """Return (``shingle``, ``node``) postings for listed shingles shared by multiple nodes."""
        rows = contents.rows.filter("digest IS NOT NULL")
        (num_postings,) = rows.agg(F.sum("listed")).first()

        key = F.xxhash64("digest")
        duplicate_filter = BloomFilter.of(contents.nodes.filter("weight > 1"), key)
        candidates, unique_rows = duplicate_filter.split(
            rows.select("digest", "row", "shingles"), key
        )
        deduplicated = candidates.groupBy("digest").agg(
            F.min("row"), F.first("shingles")
        )
        nodes = unique_rows.union(deduplicated).selectExpr("row AS node", "shingles")

        partition_fn = partial(
            _partition_postings, buckets=(num_postings or 0) // POSTINGS_PER_BUCKET + 1
        )
        buckets = nodes.mapInArrow(partition_fn, POSTINGS_SCHEMA).groupBy("bucket")
        shared = buckets.applyInArrow(
            _filter_shared_postings, "shingle bigint, node bigint"
        )
        return materialize(shared, "shared-shingles")

    def _members(self, contents: ContentNodes, postings: DataFrame) -> DataFrame:
        """Return the candidate nodes, each with its ``blocks`` and their chunk counts.

        A shingle's block key is the smallest node that has it, so near-duplicates share a few
        blocks rather than one per shingle. Shingles are ordered by node frequency, then by block.
        A node's prefix is its listed shingles without the last ``spare`` of them.
        """
        shingles = postings.groupBy("shingle").agg(
            F.count("*").alias("frequency"), F.min("node").alias("block")
        )
        shingle_counts = postings.join(isolate_for_skew_join(shingles), "shingle")
        shingle_counts = shingle_counts.groupBy("node", "frequency", "block").count()

        max_missing_sql = (
            f"size * {(1 - self._fraction).numerator} DIV {self._fraction.denominator}"
        )
        sets = contents.rows.selectExpr(
            "row AS node", "origin", "size", f"listed - {max_missing_sql} - 1 AS spare"
        )
        suffix_window = Window.partitionBy("node").orderBy(
            F.desc("frequency"), F.desc("block")
        )
        members = (
            shingle_counts.join(sets, "node")
            .withColumn("behind", F.sum("count").over(suffix_window))
            .filter("behind > spare")
            .select("node", "origin", "size", "block")
        )
        members = materialize(members.distinct(), "block-members")

        blocks = members.groupBy("block").agg(
            F.count("*").alias("nodes"),
            self._chunks(F.count("*"), F.sum("size")).alias("chunks"),
        )
        members = (
            members.join(isolate_for_skew_join(blocks.filter("nodes > 1")), "block")
            .groupBy("node", "origin", "size")
            .agg(
                F.array_sort(F.collect_list(F.struct("block", "chunks"))).alias(
                    "blocks"
                )
            )
        )
        return materialize(members.join(contents.nodes, "node"), "members")

    def _unsettled_seats(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Reassign chunks in blocks that have uncompared chunk pairs and multiple components.

        The block's largest component gets the last chunks, which are compared only with the chunks
        of other components. Every node is also tagged with its component, so pairs within a
        component are skipped.
        """
        assignments = _assign_chunks(members).filter(
            f"size({ADJACENT_CHUNKS_SQL}) < chunks"
        )
        assignments = assignments.join(components, "node", "left").drop(
            "chunk", "chunks"
        )
        assignments = assignments.withColumns(
            {"component": F.coalesce("component", "node"), "draw": F.xxhash64("node")}
        )
        component_sizes = assignments.groupBy("block", "component").agg(
            F.count("*").alias("nodes"), F.sum("size").alias("size")
        )
        largest = F.max(F.struct("nodes", "size", "component"))
        num_other_chunks = self._chunks(
            F.sum("nodes") - largest["nodes"], F.sum("size") - largest["size"]
        )
        blocks = component_sizes.groupBy("block").agg(
            largest["component"].alias("main"),
            self._chunks(largest["nodes"], largest["size"]).alias("own"),
            num_other_chunks.alias("rest"),
        )
        assignments = assignments.join(
            isolate_for_skew_join(blocks.filter("rest > 0")), "block"
        ).selectExpr(
            "node",
            "origin",
            "digest",
            "weight",
            "block",
            "if(component = main, rest + pmod(draw, own), pmod(draw, rest)) AS chunk",
            "if(component = main, rest, rest + own) AS chunks",
            "array_append(tags, component | shiftleft(1L, 63)) AS tags",
        )
        return materialize(assignments, "unsettled")

    def _with_sets(self, members: DataFrame, docs: DataFrame) -> DataFrame:
        """Add the full ``shingles`` set, recomputed from the texts of these nodes only."""
        member_filter = BloomFilter.of(members, F.col("origin"))
        texts, _ = member_filter.split(
            docs.select(self.doc_id, self.text), self._origin
        )
        sets = (
            texts.select(self._shingle_set(share=Fraction(1)))
            .select("set.*")
            .drop("size")
        )
        return members.join(sets.dropDuplicates(["digest"]), "digest")

    def _compare_tiles(
        self, assignments: DataFrame, paired_chunks_sql: str
    ) -> DataFrame:
        """Find the links in each tile and return ``TILE_LINKS_SCHEMA`` rows.

        A tile pairs a chunk with one from ``paired_chunks_sql``, possibly itself. Tags prevent a
        pair from being found twice: a node is tagged with its earlier blocks, and with its chunk in
        tiles that span two chunks.
        """
        threshold = self._fraction

        def compare_tile(tile: pa.Table) -> pa.Table:
            tree = SignatureTree(
                tile["shingles"].combine_chunks(), tile["tags"].combine_chunks()
            )
            nodes = tile["node"].to_numpy()
            weights = tile["weight"].to_numpy()
            return summarise_tile(nodes, weights, tree.similar_pairs(threshold))

        tiles = assignments.selectExpr(
            "*", f"explode({paired_chunks_sql}) AS other"
        ).selectExpr(
            "block",
            "least(chunk, other) AS low",
            "greatest(chunk, other) AS high",
            "node",
            "weight",
            "shingles",
            "tags || if(chunk = other, array(), array(~chunk)) AS tags",
        )
        return tiles.groupBy("block", "low", "high").applyInArrow(
            compare_tile, TILE_LINKS_SCHEMA
        )
