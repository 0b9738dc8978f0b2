"""Validate the fact table's foreign keys and repair them when dimension members change."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import text_to_integer
from landfall.model import SOURCE_FILE_COLUMN, Dimension
from landfall.operators.dimensions import UNKNOWN, Dimensions
from landfall.operators.frames import from_dicts
from landfall.operators.joins import prepare_lookup
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.warehouse.loader import ReconciliationError, save_dimensions
from landfall.warehouse.star import Warehouse
from landfall.warehouse.table import build_partition_filter


def check_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Count the null, default and dangling values of each foreign key in a single fact scan."""
    fact_df = warehouse.read_fact()
    dimensions = warehouse.star.dimensions
    for dim in dimensions:
        dim_keys_df = prepare_lookup(warehouse.dimensions.keys(dim).toDF(dim.check))
        fact_df = fact_df.join(dim_keys_df, F.col(dim.key) == F.col(dim.check), "left")
    key_metrics = (
        F.struct(
            F.lit(dim.key).alias("key_column"),
            F.expr("count(*) AS fact_rows"),
            F.expr(f"count(*) - count(`{dim.key}`) AS null_rows"),
            F.count_if(F.col(dim.key) == dim.default).alias("default_rows"),
            F.expr(f"count(`{dim.key}`) - count(`{dim.check}`) AS dangling_rows"),
        )
        for dim in dimensions
    )
    counts_df = fact_df.agg(F.array(*key_metrics).alias("keys")).select(
        F.inline("keys")
    )
    return counts_df.withColumn("passed", F.expr("null_rows = 0 AND dangling_rows = 0"))


def check_calendar(warehouse: Warehouse) -> DataFrame:
    """Count distinct fact dates and missing, duplicate and unreferenced calendar dates per month.

    Unreferenced dates remain when a corrected delivery no longer contains them. They do not fail
    the check.
    """
    date_col = warehouse.star.calendar_date
    fact_dates_df = (
        warehouse.read_fact()
        .select(date_col)
        .dropna()
        .distinct()
        .withColumn("used", F.lit(True))
    )
    calendar_counts_df = (
        warehouse.calendar.read().groupBy(date_col).agg(F.count("*").alias("listed"))
    )
    return (
        fact_dates_df.join(calendar_counts_df, date_col, "full_outer")
        .groupBy(F.trunc(date_col, "month").alias("month_start"))
        .agg(
            F.expr("count(used) AS fact_dates"),
            F.expr("count_if(listed IS NULL) AS missing_dates"),
            F.expr("count_if(listed > 1) AS repeated_dates"),
            F.expr("count_if(used IS NULL) AS spare_dates"),
        )
        .withColumn("passed", F.expr("missing_dates = 0 AND repeated_dates = 0"))
    )


def insert_default_members(warehouse: Warehouse) -> list[Dimension]:
    """Insert any missing default members and return the dimensions that were updated."""

    def insert_if_missing(dimension: Dimension) -> bool:
        table = warehouse.dimension(dimension)
        is_missing = (
            table.read().filter(F.col(dimension.key) == dimension.default).isEmpty()
        )
        if is_missing:
            default_member = {
                dimension.key: dimension.default,
                dimension.labels[0]: UNKNOWN,
            }
            table.append(from_dicts(warehouse.spark, [default_member], dimension.types))
        return is_missing

    dimensions = warehouse.star.dimensions
    results = run_concurrently(
        warehouse.spark, (partial(insert_if_missing, dim) for dim in dimensions)
    )
    return [dim for dim, inserted in zip(dimensions, results) if inserted]


def insert_members(
    warehouse: Warehouse, dimension: Dimension, members_df: DataFrame
) -> None:
    """Append the members whose keys are not already in the dimension table."""
    table = warehouse.dimension(dimension)
    table.append(members_df.join(table.read(), dimension.key, "left_anti"))


def with_raw_codes(warehouse: Warehouse) -> DataFrame:
    """Read the fact table and reconstruct the raw codes from its key and audit columns."""
    raw_codes = {}
    for dim in warehouse.star.dimensions:
        raw_type = warehouse.star.columns[dim.raw]
        code_from_key = (
            text_to_integer(dim.key, raw_type) if dim.numeric else F.col(dim.key)
        )
        raw_codes[dim.raw] = F.when(
            F.isnull(dim.missing), F.coalesce(dim.invalid, code_from_key)
        )
    return warehouse.fact.read().withColumns(raw_codes)


def _rewrite_partitions(
    warehouse: Warehouse, rekeyed_df: DataFrame, changed_df: DataFrame
) -> Column:
    """Overwrite the partitions in ``changed_df`` from ``rekeyed_df`` and return a filter for them."""
    if changed_df.isEmpty():
        return F.lit(False)
    partition_filter = build_partition_filter(changed_df, warehouse.fact.partition_by)
    count_before = warehouse.fact_lines().filter(partition_filter).count()
    warehouse.replace_partitions(rekeyed_df.filter(partition_filter))
    if (
        count_after := warehouse.fact_lines().filter(partition_filter).count()
    ) != count_before:
        raise ReconciliationError(
            f"rekeying turned {count_before} rows into {count_after}"
        )
    return partition_filter


def _rewrite_and_read_back(warehouse: Warehouse, rekeyed_df: DataFrame) -> DataFrame:
    """Rewrite the outdated partitions, then read them back and return the changed keys.

    Within a delivery, a key depends only on its raw code, so only the code-to-key mapping is kept
    for comparison. Codes that mapped to the default key have unbounded cardinality, so they are
    omitted and identified by their absence from the mapping.
    """
    dimensions = warehouse.star.dimensions

    def unpivot_keys(df: DataFrame, value_col: str, prefix: str = "") -> DataFrame:
        stack_args = (
            f"'{dim.key}', string(`{dim.raw}`), `{prefix}{dim.key}`"
            for dim in dimensions
        )
        stack_sql = f"stack({len(dimensions)}, {', '.join(stack_args)}) AS (key_column, code, {value_col})"
        passthrough_cols = {
            warehouse.star.key,
            SOURCE_FILE_COLUMN,
            *warehouse.fact.partition_by,
            "_outdated",
        }
        return df.selectExpr(
            *(column for column in df.columns if column in passthrough_cols), stack_sql
        )

    join_keys = [SOURCE_FILE_COLUMN, "key_column", "code"]
    default_key = F.coalesce(
        *(F.when(F.col("key_column") == dim.key, dim.default) for dim in dimensions)
    )
    is_non_default = F.col("old_key") != default_key
    old_keys = unpivot_keys(rekeyed_df, "old_key", prefix="old_")
    old_keys = old_keys.withColumn("code", F.when(is_non_default, F.col("code")))
    old_keys = old_keys.groupBy(*warehouse.fact.partition_by, *join_keys, "old_key")
    old_keys = materialize(
        old_keys.agg(F.bool_or("_outdated").alias("_outdated")), "saved-keys"
    )
    old_mapping_df = materialize(
        old_keys.filter(is_non_default).select(*join_keys, "old_key").distinct(),
        "old-keys",
    )

    partition_filter = _rewrite_partitions(
        warehouse, rekeyed_df, old_keys.filter("_outdated")
    )
    new_keys_df = unpivot_keys(
        with_raw_codes(warehouse).filter(partition_filter), "new_key"
    )
    joined_df = new_keys_df.join(prepare_lookup(old_mapping_df), join_keys, "left")
    return joined_df.withColumn("old_key", F.coalesce("old_key", default_key)).filter(
        "old_key != new_key"
    )


def rekey_fact(warehouse: Warehouse, read_back: bool = False) -> DataFrame:
    """Recompute the fact table's foreign keys to match a fresh load against the saved dimensions.

    A single scan detects changes across all dimensions, and only affected partitions are rewritten.
    Returns one row per record and changed ``key_column``, with ``old_key`` and ``new_key``. Raises
    ``ReconciliationError`` if the rewrite changes the row count.

    With ``read_back``, the result reads from the rewritten files instead of a materialized copy of
    the changed rows, so it must be consumed before the next write to the fact table.
    """
    fact_table = warehouse.fact
    dimensions = warehouse.star.dimensions
    old_col_names = {
        name: f"old_{name}" for dim in dimensions for name in (dim.key, dim.invalid)
    }
    existing_df = with_raw_codes(warehouse).withColumnsRenamed(old_col_names)
    rekeyed_df = warehouse.dimensions.with_keys(existing_df, *dimensions).withColumns(
        {dim.invalid: F.when(F.isnull(dim.check), F.col(dim.raw)) for dim in dimensions}
    )
    id_cols = dict.fromkeys(
        (warehouse.star.key, SOURCE_FILE_COLUMN, *fact_table.partition_by)
    )
    has_changed_sql = " OR ".join(
        f"`{new}` IS DISTINCT FROM `{old}`" for new, old in old_col_names.items()
    )
    rekeyed_df = rekeyed_df.withColumn("_outdated", F.expr(has_changed_sql))
    if read_back:
        key_changes_df = _rewrite_and_read_back(warehouse, rekeyed_df)
        return key_changes_df.select(*id_cols, "key_column", "old_key", "new_key")

    changed_df = rekeyed_df.filter("_outdated").select(
        *id_cols, *old_col_names, *old_col_names.values()
    )
    changed_df = materialize(changed_df, "rekeyed")
    _rewrite_partitions(warehouse, rekeyed_df, changed_df)

    stack_args = ", ".join(
        f"'{dim.key}', `{old_col_names[dim.key]}`, `{dim.key}`" for dim in dimensions
    )
    stack_sql = (
        f"stack({len(dimensions)}, {stack_args}) AS (key_column, old_key, new_key)"
    )
    return changed_df.selectExpr(*id_cols, stack_sql).filter("old_key != new_key")


def refresh_code_lists(
    warehouse: Warehouse, new_dimensions: Dimensions, read_back: bool = False
) -> DataFrame:
    """Overwrite the dimension tables and rekey the fact table without rereading any delivery.

    Codes of added members move from the default key to their own key, and codes of removed members
    fall back to the default. Returns the changes as :func:`rekey_fact` does. Idempotent: a second
    call changes no rows.
    """
    save_dimensions(new_dimensions, warehouse)
    return rekey_fact(warehouse, read_back)
