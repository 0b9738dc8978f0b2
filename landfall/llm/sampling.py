"""Deterministic sampling: holdout folds and size-limited samples for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.runtime.scratch import materialize

MAX_LABELS = 256


def in_fold(id_col: str, fold: int, folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` is ``fold``; false for a null id."""
    return (F.crc32(F.col(id_col).cast("string")) % folds).eqNullSafe(fold)


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1), preserving order."""
    return (F.shiftright(hash_value, 12) + (2**51 + 0.5)) / 2**52


def stratified_sample(
    df: DataFrame, label_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_rows`` rows with a non-null label, roughly balanced across labels.

    Rows are selected by a hash of their values, so the sample is independent of partitioning.
    Duplicate rows are removed. Adds two columns: ``draw``, a random sort key, and ``weight``, the
    inverse sampling rate. Raises ``ValueError`` if there are more than ``MAX_LABELS`` labels.
    """
    labelled = df.filter(F.col(label_col).isNotNull())
    label_counts = materialize(labelled.groupBy(label_col).count(), "label-sizes")
    num_labels = label_counts.count()
    if num_labels > MAX_LABELS:
        raise ValueError(
            f"{label_col} has {num_labels} values; at most {MAX_LABELS} are supported"
        )

    weight = F.greatest(F.col("count") * num_labels / max_rows, F.lit(1.0)).alias(
        "weight"
    )
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    sampled = (
        labelled.join(F.broadcast(label_counts.select(label_col, weight)), label_col)
        .filter(uniform(row_hash) * F.col("weight") < 1)
        .withColumn("draw", F.xxhash64(row_hash))
    )
    sampled = materialize(sampled.distinct(), "sample")
    (cutoff,) = (
        sampled.select("draw")
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()
    )
    return sampled.filter(F.col("draw") <= F.lit(cutoff))
