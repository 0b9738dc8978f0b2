"""Upsert into a partitioned table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import null_safe_join
from landfall.warehouse.table import Table, build_partition_filter


def merge_into(
    table: Table,
    changes_df: DataFrame,
    key: Sequence[str],
    update: Mapping[str, str],
    update_if: str,
) -> None:
    """Upsert ``changes_df``, a materialized DataFrame with one row per key, into a summary table.

    ``key`` must include the partition columns. Rows with new keys are inserted unchanged. For
    matched rows that satisfy ``update_if``, each column in ``update`` is set to its SQL expression,
    which can reference ``saved.<column>`` and ``new.<column>``. Callers use ``update_if`` to make
    the merge idempotent.
    """
    if not table.exists():
        table.overwrite_partitions(changes_df.select(*table.types))
        return

    target_df = table.read().filter(
        build_partition_filter(changes_df, table.partition_by)
    )
    source_df = changes_df.select(*key, F.struct("*").alias("new"))
    joined_df = null_safe_join(target_df.alias("saved"), source_df, key, "left")
    select_exprs = (
        (
            f"if(_update, {update[name]}, `{name}`) AS `{name}`"
            if name in update
            else f"`{name}`"
        )
        for name in table.types
    )
    existing_df = joined_df.withColumn(
        "_update", F.expr(f"new IS NOT NULL AND ({update_if})")
    )
    inserts_df = null_safe_join(changes_df, target_df.select(*key), key, "left_anti")
    table.overwrite_partitions(
        existing_df.selectExpr(*select_exprs).union(inserts_df.select(*table.types))
    )
