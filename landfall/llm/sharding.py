"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by a hash of the document id and the child's name, scaled by
its weight, and the highest score is selected (Weil et al., "CRUSH", 2006, with exponential straws).
A child's score is independent of its siblings, so when weights change, documents only move into or
out of the reweighted subtrees, never between two unchanged ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.prefix_sums import with_rank
from landfall.llm.sampling import uniform
from landfall.runtime.scratch import materialize

LEVEL_TYPE = "array<array<struct<name: string, weight: double, next: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def build_regular_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build ``num_shards`` equally weighted shards, filling racks and regions sequentially.

    When all regions are full, the next shard starts a new region. No other weights change in that
    case, so the new shard receives an equal share and no documents move between existing shards.
    """
    rack_ids = (shard_id // shards_per_rack for shard_id in range(num_shards))
    return [
        Shard(shard_id, f"region-{rack_id // racks_per_region}", f"rack-{rack_id}")
        for shard_id, rack_id in enumerate(rack_ids)
    ]


def _iter_levels(tree: Sequence[Shard]) -> Iterator[list[list[dict]]]:
    """Yield each level's nodes by parent; ``next`` is a node's index, or a leaf's shard number."""
    parents = [[shard for shard in tree if shard.weight > 0]]
    if not parents[0] or len({shard.number for shard in tree}) < len(tree):
        raise ValueError(
            "a tree needs a shard with positive weight, and distinct shard numbers"
        )
    for depth in (1, 2, 3):
        level, nodes = [], []
        for parent in parents:
            children: dict[tuple, list[Shard]] = {}
            for shard in parent:
                children.setdefault(shard.path[:depth], []).append(shard)
            level.append(
                [
                    {
                        "name": json.dumps(path),
                        "weight": float(sum(shard.weight for shard in shards)),
                        "next": shards[0].number if depth == 3 else node_index,
                    }
                    for node_index, (path, shards) in enumerate(
                        children.items(), len(nodes)
                    )
                ]
            )
            nodes += children.values()
        yield level
        parents = nodes


def compute_shard_id(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for ``key``. All null keys map to the same shard."""

    def score_child(child: Column) -> Column:
        score = (
            F.log(uniform(F.xxhash64(F.lit(seed), child["name"], key)))
            / child["weight"]
        )
        return F.struct(score.alias("length"), child["next"].alias("next"))

    node_index = F.lit(0)
    for level in _iter_levels(tree):
        children = F.get(F.from_json(F.lit(json.dumps(level)), LEVEL_TYPE), node_index)
        node_index = F.array_max(F.transform(children, score_child))["next"]
    return node_index


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    ``slot`` is a contiguous, zero-based row number within the shard, in seeded random order, and is
    computed by multiple tasks per shard. Rows with equal or null keys share a shard and get
    consecutive slots, but no single task has to process them all. The rows are materialized and
    shuffled once, so drop unneeded wide columns first.
    """
    sharded = df.select(
        F.struct("*").alias("row"),
        compute_shard_id(F.col(key_col), tree, seed).alias("shard"),
        F.xxhash64(F.lit(seed), key_col).alias("draw"),
        F.monotonically_increasing_id().alias("serial"),
    )
    ranked = with_rank(
        materialize(sharded, "shards"), "shard", "draw", "serial", "slot"
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return ranked.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame,
    path: str,
    tree: Sequence[Shard],
    key_col: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write the rows as Parquet files under ``path/shard=N``. The path must not exist yet.

    Spark splits large shards over several tasks and files.
    """
    sharded = docs.withColumn("shard", compute_shard_id(F.col(key_col), tree, seed))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
