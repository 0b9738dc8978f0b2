"""Grouping of linked rows into connected components, shared by text and vector similarity search.

Rows with identical content are deduplicated into one weighted node before any comparison. Tasks
compare bounded tiles of nodes, and emit for each node only its link count and one node that it is
connected to. The pairs within a large cluster of near-duplicates are thus never emitted as rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.graph import connected_components
from landfall.operators.joins import isolate_for_skew_join
from landfall.runtime.scratch import materialize

TILE_LINKS_SCHEMA = "node bigint, root bigint, links bigint"


def summarise_tile(
    nodes: np.ndarray,
    weights: np.ndarray,
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.Table:
    """Reduce a tile's linked pairs to ``TILE_LINKS_SCHEMA`` rows using union-find.

    ``pairs`` yields batches of index pairs into ``nodes``, each pair exactly once. ``root`` is the
    smallest node in a node's component within the tile, and ``links`` is the total weight of its
    neighbours.
    """
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    link_counts = np.zeros(len(unique_nodes), np.int64)
    for left, right in pairs:
        np.add.at(link_counts, inverse[left], weights[right])
        np.add.at(link_counts, inverse[right], weights[left])
        left_roots = roots[inverse[left]]
        right_roots = roots[inverse[right]]
        while (needs_merge := left_roots != right_roots).any():
            left_roots = left_roots[needs_merge]
            right_roots = right_roots[needs_merge]
            np.minimum.at(
                roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
            left_roots = roots[left_roots]
            right_roots = roots[right_roots]
    is_linked = link_counts > 0
    columns = {"node": unique_nodes, "root": unique_nodes[roots], "links": link_counts}
    return pa.table({name: values[is_linked] for name, values in columns.items()})


@dataclass(frozen=True)
class ContentNodes:
    """Input rows and their graph nodes, one per distinct content digest.

    ``rows`` is a materialized table with a unique ``row`` number, an ``id``, and a content
    ``digest``, which is null if the row cannot be linked. ``nodes`` has one row per ``digest``,
    with its smallest row number (``node``), row count (``weight``) and smallest id (``first_id``).
    """

    rows: DataFrame
    nodes: DataFrame

    @classmethod
    def of(cls, rows: DataFrame) -> ContentNodes:
        rows = materialize(
            rows.withColumn("row", F.monotonically_increasing_id()), "contents"
        )
        nodes = (
            rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("row"), F.count("*"), F.min("id"))
            .toDF("digest", "node", "weight", "first_id")
        )
        return cls(rows, materialize(nodes, "nodes"))

    def labelled(self, components: DataFrame) -> DataFrame:
        """Add ``is_linked``, ``component_id`` and ``group`` to ``rows`` from the node components.

        ``component_id`` is the smallest id in a row's group. ``group`` is a unique group key even
        if ids are null or duplicated. Extra columns of ``components`` are passed through.
        """
        nodes = (
            self.nodes.join(components, "node", "left")
            .filter("component IS NOT NULL OR weight > 1")
            .withColumn("group", F.coalesce("component", "node"))
        )
        nodes = materialize(nodes.drop("node", "component"), "linked-nodes")
        component_ids = nodes.groupBy("group").agg(
            F.min("first_id").alias("component_id")
        )
        labelled_nodes = nodes.join(isolate_for_skew_join(component_ids), "group").drop(
            "first_id"
        )
        return self.rows.join(labelled_nodes, "digest", "left").withColumns(
            {
                "is_linked": F.isnotnull("weight"),
                "component_id": F.coalesce("component_id", "id"),
                "group": F.coalesce("group", "row"),
            }
        )

    def grouped(self, tile_links: DataFrame) -> DataFrame:
        """Like :meth:`labelled`, but add ``n_links``. Tiles must report each link exactly once."""
        tile_links = materialize(tile_links, "tile-links")
        link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
        components = link_counts.join(
            connected_components(tile_links, "node", "root"), "node"
        )
        n_links = F.expr("coalesce(links, 0) + coalesce(weight, 1) - 1")
        return self.labelled(components).withColumn("n_links", n_links)
