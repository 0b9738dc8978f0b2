"""Compact the JSON fact table into a Parquet copy with a few large files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.frames import from_dicts
from landfall.operators.joins import null_safe_join
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.runtime.tasks import bounded_tasks
from landfall.warehouse.loader import ReconciliationError
from landfall.warehouse.star import LOAD_ID, Warehouse, new_load_id
from landfall.warehouse.table import Table, build_partition_filter

# The fact table is about 15x smaller in Parquet than in JSON, so this yields files of about 256 MB.
JSON_BYTES_PER_FILE = 4 << 30

# Monthly partitions up to this size share one job, which shuffles each to a task and sorts it.
SMALL_MONTH_JSON_BYTES = 32 << 20

# Estimated uncompressed size of a JSON data file, assuming an 8x ratio for compressed files.
_JSON_BYTES = "if(endswith(name, '.json'), length, 8 * length)"


def _compute_checksums(
    table: Table, group: Sequence[str], suffix: str, *measures: Column
) -> DataFrame:
    """Compute the row count and sum of row hashes per group, to compare tables without a full shuffle.

    ``xxhash64`` skips nulls, so a null indicator for each column is included in the hash.
    """
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in table.types)
    return (
        table.read()
        .groupBy(*group)
        .agg(
            F.expr(f"count(*) AS rows_{suffix}"),
            F.expr(
                f"sum(cast(xxhash64({hash_args}) AS decimal(20))) AS hashes_{suffix}"
            ),
            *measures,
        )
    )


def _copy_small_months(old: Table, new: Table, plan_df: DataFrame) -> None:
    """Create the compacted table from the monthly partitions in ``plan_df`` in a single job."""
    partition_cols = new.partition_by
    # Assign one task per output file. The unpartitioned window only holds one row per month.
    first_task_id = F.sum("_files").over(Window.orderBy(*partition_cols)) - F.col(
        "_files"
    )
    plan_df = plan_df.withColumn("_first_task", first_task_id)
    (total_files,) = plan_df.agg(F.sum("_files")).first()

    source_df = null_safe_join(
        old.read().filter(build_partition_filter(plan_df, partition_cols)),
        plan_df,
        partition_cols,
    )
    task_id = F.col("_first_task") + F.pmod(F.xxhash64(*new.types), F.col("_files"))
    new.create(
        source_df.repartitionById(total_files or 1, task_id.cast("int")).select(
            *new.types
        )
    )


def _copy_large_months(old: Table, new: Table, plan_df: DataFrame) -> None:
    """Copy each partition directory in ``plan_df`` separately, avoiding a shuffle and a sort."""

    def copy_partition(partition_dir: str, num_files: int) -> None:
        new.partition(partition_dir).create(
            old.partition(partition_dir).read().coalesce(num_files)
        )

    partitions = plan_df.orderBy(F.desc("_bytes")).select("_folder", "_files").collect()
    with bounded_tasks(old.spark):
        run_concurrently(
            old.spark, (partial(copy_partition, *partition) for partition in partitions)
        )


def compact_fact(
    warehouse: Warehouse,
    measures: Mapping[str, Column] | None = None,
    json_bytes_per_file: int = JSON_BYTES_PER_FILE,
) -> DataFrame:
    """Write a Parquet copy to ``compacted/<load id>`` and verify it against the JSON fact table.

    The JSON table and earlier copies are left unchanged. Each month's file count depends on its
    size and never exceeds the original count. Saves and returns a report with both tables' row and
    file counts per month, the ``copy`` path and any ``measures`` computed on the copy.

    Raises ``ReconciliationError`` if the tables differ. Otherwise warehouse readers use the copy
    until the JSON table changes.
    """
    source = warehouse.fact
    partition_cols = warehouse.star.partition_by
    load_id = new_load_id()
    target = warehouse.compacted(load_id)
    fact_version = warehouse.fact_edition()
    files_by_partition = source.files().groupBy(*partition_cols)
    sizes_df = files_by_partition.agg(
        F.expr("count(*) AS files_before"),
        F.expr(f"sum({_JSON_BYTES}) AS _bytes"),
        F.expr(f"min(substring_index(folder, '/', {len(partition_cols)})) AS _folder"),
    )
    num_files_sql = f"greatest(1, least(files_before, ceil(_bytes / {json_bytes_per_file}))) AS _files"
    plan_df = materialize(sizes_df.selectExpr("*", num_files_sql), "file-plan")
    is_small = F.col("_bytes") <= SMALL_MONTH_JSON_BYTES
    _copy_small_months(
        source, target, plan_df.filter(is_small).select(*partition_cols, "_files")
    )
    _copy_large_months(source, target, plan_df.filter(~is_small))

    extra_aggs = (measure.alias(name) for name, measure in (measures or {}).items())
    before_df = _compute_checksums(source, partition_cols, "before")
    after_df = _compute_checksums(target, partition_cols, "after", *extra_aggs)
    files_after_df = (
        target.files().groupBy(*partition_cols).agg(F.count("*").alias("files_after"))
    )
    comparison_df = null_safe_join(before_df, after_df, partition_cols, "full_outer")
    for file_counts_df in (
        plan_df.select(*partition_cols, "files_before"),
        files_after_df,
    ):
        comparison_df = null_safe_join(
            comparison_df, file_counts_df, partition_cols, "left"
        )
    checksums_match = F.expr(
        "rows_before <=> rows_after AND hashes_before <=> hashes_after"
    )
    comparison_df = comparison_df.withColumns(
        {"verified": checksums_match, "copy": F.lit(target.path)}
    )

    report_df = warehouse.save_report("compaction", comparison_df, load_id)
    if not report_df.filter("NOT verified").isEmpty():
        raise ReconciliationError(f"{target.path} differs from the JSON fact")
    entry = {LOAD_ID: load_id, "edition": fact_version}
    compaction_log = warehouse.compaction_log
    compaction_log.append(from_dicts(warehouse.spark, [entry], compaction_log.types))
    return report_df
