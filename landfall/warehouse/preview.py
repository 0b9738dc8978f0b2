"""Preview the impact of updated code lists on the warehouse before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import text_to_integer
from landfall.model import Dimension
from landfall.operators.dimensions import Dimensions
from landfall.operators.frames import union_all
from landfall.operators.profile import value_counts
from landfall.warehouse.star import Warehouse


def _dimension_snapshot(
    dimensions: Dimensions, dimension: Dimension, is_new: bool
) -> DataFrame:
    """Return a dimension's rows with join keys to match fact rows by foreign key or invalid code."""
    key = F.col(dimension.key)
    raw_code = (
        text_to_integer(dimension.key, "bigint").cast("string")
        if dimension.numeric
        else key
    )
    members_df = dimensions.read(dimension).filter(F.isnotnull(key))
    return members_df.select(
        F.lit(dimension.name).alias("dimension"),
        key.alias("member_id"),
        F.array(F.lit(dimension.key), key).alias("as_key"),
        F.array(F.lit(dimension.invalid), raw_code).alias("as_unknown_code"),
        F.array(*dimension.labels).alias("labels"),
        F.lit(is_new).alias("is_new"),
    )


def preview_changes(warehouse: Warehouse, new_dimensions: Dimensions) -> DataFrame:
    """Return the members that ``new_dimensions`` adds, relabels or removes.

    ``records`` counts the affected fact rows. For an added member, these are the rows that rekeying
    could move off the default key. For a removed member, they are the rows that would lose their
    key. A single fact scan covers all dimensions.
    """
    dim_specs = warehouse.star.dimensions
    member_cols = ["dimension", "member_id", "as_key", "as_unknown_code"]
    versions = ((warehouse.dimensions, False), (new_dimensions, True))
    change_type_sql = """CASE WHEN NOT bool_or(was_listed) THEN 'added'
                     WHEN NOT bool_or(is_listed) THEN 'removed'
                     WHEN bool_or(was_listed != is_listed) THEN 'relabelled' END AS change"""
    changes_df = (
        union_all(
            _dimension_snapshot(dimensions, dim, is_new)
            for dim in dim_specs
            for dimensions, is_new in versions
        )
        .groupBy(*member_cols, "labels")
        .agg(
            F.expr("bool_or(NOT is_new) AS was_listed"),
            F.expr("bool_or(is_new) AS is_listed"),
        )
        .groupBy(*member_cols)
        .agg(F.expr(change_type_sql))
        .filter("change IS NOT NULL")
        .withColumn("saved_as", F.expr("if(change = 'added', as_unknown_code, as_key)"))
    )
    reference_cols = [name for dim in dim_specs for name in (dim.key, dim.invalid)]
    counts_df = value_counts(warehouse.fact.read(), reference_cols)
    counts_df = counts_df.selectExpr("array(column_name, value) AS saved_as", "count")
    return changes_df.join(counts_df, "saved_as", "left").selectExpr(
        "dimension", "member_id", "change", "coalesce(count, 0) AS records"
    )
