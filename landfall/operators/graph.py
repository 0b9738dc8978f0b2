"""Graph algorithms whose iteration count is logarithmic in graph size, regardless of diameter.

Each iteration is materialized to the shared scratch directory, which truncates lineage and
tolerates executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.runtime.scratch import materialize


def resolve_chains(links_df: DataFrame, node_col: str, successor_col: str) -> DataFrame:
    """Return the ``end`` of each node's successor chain and the number of ``hops`` to reach it.

    ``links_df`` has one row per node. A chain ends at a successor that is null or has no row. Both
    results are null for a chain that enters a cycle. Pointer jumping doubles the distance covered
    in each iteration; if an iteration resolves no chain, only cycles remain.
    """
    pointers_df = links_df.selectExpr(
        f"`{node_col}` AS node",
        f"coalesce(`{successor_col}`, `{node_col}`) AS target",
        f"if(`{successor_col}` IS NULL, 0, 1) AS hops",
        f"`{successor_col}` IS NULL AS ended",
    )
    prev_unresolved_count = None
    while True:
        pointers_df = materialize(pointers_df, "chains")
        unresolved_count = pointers_df.filter("NOT ended").count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        next_pointers_df = pointers_df.toDF(
            "target", "next_target", "next_hops", "next_ended"
        )
        pointers_df = pointers_df.join(next_pointers_df, "target", "left").selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
    return pointers_df.selectExpr(
        f"node AS `{node_col}`",
        "if(ended, target, NULL) AS `end`",
        "if(ended, hops, NULL) AS hops",
    )


def _canonical_edges(pairs_df: DataFrame, src: str, dst: str) -> DataFrame:
    edges_df = pairs_df.select(
        F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    )
    return materialize(edges_df.filter("low < high").distinct(), "edges")


def _select_representatives(edges_df: DataFrame, step: int) -> DataFrame:
    """Select the minimum of each node and its neighbours under this step's ordering.

    The first ordering is by node ID and later ones are pseudorandom. Each is used for two steps,
    which is enough to contract a star graph of any size.
    """
    adjacency_expr = (
        "stack(4, low, high, high, low, low, low, high, high) AS (node, other)"
    )
    neighbours_df = edges_df.selectExpr(adjacency_expr)
    order = F.col("other") if step < 2 else F.xxhash64("other", F.lit(step // 2))
    representatives_df = neighbours_df.groupBy("node").agg(
        F.min_by("other", order).alias("leader")
    )
    return materialize(representatives_df, "leaders")


def connected_components(pairs_df: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its members.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020) until no edges remain. Each step merges nodes into their representatives,
    removing a constant fraction of nodes from both long chains and large star graphs. Adjacency
    lists are never collected.
    """
    edges_df = _canonical_edges(pairs_df, src, dst)
    contractions = []
    while not contractions or not edges_df.isEmpty():
        representatives_df = _select_representatives(edges_df, step=len(contractions))
        contractions.append(representatives_df)
        for endpoint in ("low", "high"):
            edges_df = edges_df.join(
                representatives_df.toDF(endpoint, f"{endpoint}_leader"), endpoint
            )
        edges_df = _canonical_edges(edges_df, "low_leader", "high_leader")

    labels_df = contractions.pop().toDF("node", "component")
    for representatives_df in reversed(contractions):
        labels_df = representatives_df.join(
            labels_df.toDF("leader", "component"), "leader", "left"
        )
        labels_df = labels_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
        labels_df = materialize(labels_df, "labels")
    return labels_df
