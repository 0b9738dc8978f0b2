"""Dimension tables and the lookups that map codes to keys and keys to labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import text_to_integer
from landfall.model import Dimension
from landfall.operators.frames import union_all
from landfall.operators.joins import prepare_lookup
from landfall.operators.keys import COPIES, distinct_keyed_rows, deduplicate_with_counts

UNKNOWN = "unknown"

DimensionReader = Callable[[Dimension], DataFrame]


class Dimensions:
    """The lazily loaded dimension tables of a star schema.

    Tables may contain duplicate keys, duplicate rows and null keys: lookups never fan out or drop
    rows. Pass ``read_keys`` for tables whose keys are cheaper to read than their labels.
    """

    def __init__(
        self, read: DimensionReader, read_keys: DimensionReader | None = None
    ) -> None:
        self.read = read
        self._read_keys = read_keys or read
        self._lookups: dict[Dimension, DataFrame] = {}

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the distinct rows with a non-null key."""
        return distinct_keyed_rows(self.read(dimension), dimension.key)

    def keys(self, dimension: Dimension) -> DataFrame:
        """Return the distinct non-null keys."""
        return distinct_keyed_rows(
            self._read_keys(dimension).select(dimension.key), dimension.key
        )

    def with_keys(self, df: DataFrame, *dimensions: Dimension) -> DataFrame:
        """Add two columns per dimension: the matched key and the repaired key.

        The matched key is null if there is no match; a null code is looked up as the default. The
        repaired key is never null: null and unmatched codes fall back to the default.
        """
        for dimension in dimensions:
            default = int(dimension.default) if dimension.numeric else dimension.default
            code = F.coalesce(dimension.raw, F.lit(default))
            df = df.join(self._lookup(dimension), code == F.col("_code"), "left").drop(
                "_code"
            )
        repaired_keys = {
            dimension.key: F.coalesce(
                F.when(F.isnotnull(dimension.raw), F.col(dimension.check)),
                F.lit(dimension.default),
            )
            for dimension in dimensions
        }
        return df.withColumns(repaired_keys)

    def with_labels(self, df: DataFrame, *dimensions: Dimension) -> DataFrame:
        """Join dimension labels, using the minimum label per key, or 'unknown' if there is none."""
        for dimension in dimensions:
            labels = self.read(dimension).groupBy(dimension.key)
            labels = labels.agg(
                *(F.min(label).alias(label) for label in dimension.labels)
            )
            df = df.join(prepare_lookup(labels), dimension.key, "left")
        return df.fillna(UNKNOWN, [label for dim in dimensions for label in dim.labels])

    def audit(self, *dimensions: Dimension) -> DataFrame:
        """Count rows read, null keys, distinct keyed rows and distinct keys per dimension."""
        combined_df = union_all(
            df.select(
                F.lit(dimension.name).alias("dimension"),
                F.col(dimension.key).alias("key"),
                F.array("*").alias("row"),
            )
            for dimension, df in zip(dimensions, map(self.read, dimensions))
        )
        # Add a zero-count row per dimension so that empty dimensions still appear in the result.
        names = F.explode(F.lit([dimension.name for dimension in dimensions])).alias(
            "dimension"
        )
        zero_counts_df = combined_df.sparkSession.range(1, numPartitions=1).select(
            names, F.lit(0).alias(COPIES)
        )
        counts_df = (
            deduplicate_with_counts(combined_df)
            .unionByName(zero_counts_df, allowMissingColumns=True)
            .groupBy("dimension")
            .agg(
                F.sum(COPIES).alias("rows_read"),
                F.expr(f"sum(if(key IS NULL, {COPIES}, 0)) AS null_keys"),
                F.count("key").alias("total"),
                F.count_distinct("key").alias("uniq"),
            )
        )
        return counts_df.selectExpr(
            "*", "total > uniq AS has_duplicates", "total = 0 AS is_empty"
        )

    def _lookup(self, dimension: Dimension) -> DataFrame:
        """Return a lookup with one key per code, taking the minimum string among equal numbers."""
        if dimension not in self._lookups:
            if dimension.numeric:
                code = text_to_integer(dimension.key, "bigint").alias("_code")
                lookup_df = (
                    self._read_keys(dimension).groupBy(code).agg(F.min(dimension.key))
                )
            else:
                lookup_df = self.keys(dimension).select(dimension.key, dimension.key)
            self._lookups[dimension] = prepare_lookup(
                lookup_df.toDF("_code", dimension.check)
            )
        return self._lookups[dimension]
