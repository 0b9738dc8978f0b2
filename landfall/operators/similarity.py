"""Fuzzy matching and nearest-neighbour search without a full cross join."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.ranking import top_n_per_group

ITEMS_PER_BLOCK = 256
RANKING_DECIMALS = 9


def _with_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each string into itself and all of its single-character deletions."""
    exploded_df = df.withColumn(
        "_gap", F.expr(f"explode(sequence(0, length(`{text_col}`)))")
    )
    variant = F.expr(
        f"concat(left(`{text_col}`, _gap), substr(`{text_col}`, _gap + 2))"
    )
    return exploded_df.withColumn("_variant", variant).drop("_gap")


def match_within_one_edit(
    texts_df: DataFrame,
    text_col: str,
    words_df: DataFrame,
    word_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Return the (text, word) pairs in the same group whose edit ``distance`` is 0 or 1.

    Such strings are equal after deleting at most one character from each, which turns the search
    into an equi-join. Texts too long to match any word are filtered out before expansion.
    """
    max_length = words_df.agg(F.max(F.length(word_col))).scalar()
    variants_df = _with_deletion_variants(
        texts_df.where(F.length(text_col) <= max_length + 1), text_col
    )
    pairs_df = variants_df.join(
        _with_deletion_variants(words_df, word_col), [*group_cols, "_variant"]
    ).drop("_variant")
    return (
        pairs_df.withColumn("distance", F.levenshtein(text_col, word_col))
        .where("distance <= 1")
        .distinct()
    )


def nearest_by_cosine(
    df: DataFrame,
    item_col: str,
    feature_col: str,
    weight_col: str,
    k: int,
    block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours: ``peer_rank``, ``peer`` and ``similarity``.

    ``df`` holds one positive weight per item and feature, and is scanned three times. Items must be
    strings and are hashed into blocks of about ``block`` items. Each task multiplies the matrices
    of two blocks and emits only each item's local top k, which is exact because the global top k
    are among them. Items that share no feature are not neighbours; ties go to the smaller ``peer``.
    """
    df = df.select(item_col, feature_col, weight_col).toDF("item", "feature", "weight")
    num_blocks = max(1, math.ceil(df.select("item").distinct().count() / block))
    block_id = F.expr(f"cast(pmod(xxhash64(item), {num_blocks}) AS int)")
    all_block_ids = F.expr(f"explode(sequence(0, {num_blocks - 1}))")
    items_df = df.withColumn("row", block_id).withColumn("column", all_block_ids)
    peers_df = (
        df.toDF(*df.columns)
        .withColumn("row", all_block_ids)
        .withColumn("column", block_id)
    )

    def to_normalized_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = pdf.pivot(index="item", columns="feature", values="weight").fillna(0)
        return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)

    def find_local_top_k(
        items_pdf: pd.DataFrame, peers_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if items_pdf.empty or peers_pdf.empty:
            return pd.DataFrame()
        left, right = to_normalized_matrix(items_pdf).align(
            to_normalized_matrix(peers_pdf), join="inner", axis=1
        )
        cosine = left.to_numpy() @ right.to_numpy().T
        cosine[left.index.to_numpy()[:, None] == right.index.to_numpy()] = 0
        score = np.where(cosine > 0, cosine.round(RANKING_DECIMALS), -1)
        top_indices = np.argsort(-score, axis=1, kind="stable")[:, :k]
        neighbours = {
            "item": left.index.repeat(top_indices.shape[1]),
            "peer": right.index[top_indices.ravel()],
            "similarity": np.take_along_axis(cosine, top_indices, axis=1).ravel(),
        }
        return pd.DataFrame(neighbours)

    block_pairs = items_df.groupBy("row", "column").cogroup(
        peers_df.groupBy("row", "column")
    )
    candidates_df = block_pairs.applyInPandas(
        find_local_top_k, "item string, peer string, similarity double"
    )
    order_by = [F.round("similarity", RANKING_DECIMALS).desc(), "peer"]
    ranked_df = top_n_per_group(
        candidates_df.where("similarity > 0"), ["item"], order_by, k, "peer_rank"
    )
    return ranked_df.select(
        F.col("item").alias(item_col), "peer_rank", "peer", "similarity"
    )
