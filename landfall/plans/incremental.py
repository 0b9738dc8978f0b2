"""Jobs that update tables incrementally by merging one delivery at a time.

Each table logs the deliveries merged into it. Merges are order-independent and idempotent, so
both completed and interrupted merges are safe to rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import COLUMNS, MAX_DEPARTURE_DAY, PORTS
from landfall.functions.days import valid_day_or_null
from landfall.model import BATCH_COLUMN, SOURCE_FILE_COLUMN, to_ddl
from landfall.operators.keys import get_distinct_file_versions
from landfall.runtime import filesystem
from landfall.runtime.scratch import new_scratch_path, scratch_scope
from landfall.runtime.tasks import bounded_tasks
from landfall.sources.dataset import Source, open_arrivals
from landfall.sources.deliveries import Deliveries
from landfall.warehouse.layers import LayeredTable
from landfall.warehouse.table import Table, batch_of, with_batch


def _merge_deliveries(
    table: LayeredTable,
    deliveries: Deliveries,
    names: Sequence[str] | None,
    compute_changes: Callable[[Sequence[str]], DataFrame],
) -> None:
    """Work out the changes of the new deliveries in one scan, then merge them one by one.

    A merge raises unless it saves as many rows as were staged for its delivery.
    """
    merged = table.merged_names()
    requested = deliveries.names() if names is None else names
    names = [name for name in requested if name not in merged]
    if not names:
        return
    with scratch_scope(table.spark), bounded_tasks(table.spark):
        changes = with_batch(compute_changes(names))
        path = new_scratch_path(table.spark, "changes")
        types = dict(changes.dtypes)
        staging = Table(
            table.spark, path, types, "parquet", (BATCH_COLUMN,), rebalance=False
        )
        staging.create(changes)
        changes = staging.read()
        counts = dict(changes.groupBy(SOURCE_FILE_COLUMN).count().collect())
        for name in names:
            table.merge(
                name,
                changes.filter(F.col(BATCH_COLUMN) == batch_of(name)),
                counts.get(name, 0),
            )


def fact_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert deliveries into a table of the latest record per ``cicid``, and return the table.

    Merges the named deliveries, or all unmerged ones by default. The latest delivery takes
    precedence, with ties broken by the record that sorts highest. Each merge writes the delivery's
    inserts and updates as a new layer, without reading or rewriting earlier records.
    """
    dataset = open_arrivals(spark, source)
    fields = {
        SOURCE_FILE_COLUMN: "string",
        **{name: COLUMNS[name] for name in dataset.star.attributes},
    }
    table = LayeredTable(
        spark,
        filesystem.join(
            output_dir or new_scratch_path(spark, "merged"), "current_entries"
        ),
        types={
            "cicid": "bigint",
            "latest": f"struct<{to_ddl(fields)}>",
            "first_file": "string",
            "versions": "bigint",
        },
        combine={"latest": "max", "first_file": "min", "versions": "sum"},
    )

    def compute_upserts(names: Sequence[str]) -> DataFrame:
        df = dataset.rows(names)
        with bounded_tasks(spark, df):
            entries = get_distinct_file_versions(df, "cicid", list(fields))
        entries = entries.withColumnRenamed("version", "latest")
        return entries.withColumn("first_file", F.col(SOURCE_FILE_COLUMN))

    _merge_deliveries(table, dataset.deliveries, names, compute_upserts)
    entries = table.read().select("*", "latest.*")
    return entries.select(*COLUMNS, SOURCE_FILE_COLUMN, "first_file", "versions")


def mart_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Incrementally refresh and return the monthly arrival and departure counts per port.

    Merges the named deliveries, or all unmerged ones by default, and reads no others.
    Late-arriving records count towards their reporting month. The summary table is small, so each
    merge rewrites it in full.
    """
    dataset = open_arrivals(spark, source)
    key_types = {"i94yr": "int", "i94mon": "int", "port_id": "string"}
    count_columns = ("arrival_count", "departure_count", "file_count")
    table = LayeredTable(
        spark,
        filesystem.join(output_dir or new_scratch_path(spark, "merged"), "port_months"),
        types={
            **key_types,
            **dict.fromkeys(count_columns, "bigint"),
            "last_file": "string",
        },
        combine={**dict.fromkeys(count_columns, "sum"), "last_file": "max"},
        max_layers=1,
    )

    def compute_totals(names: Sequence[str]) -> DataFrame:
        records = dataset.dimensions.with_keys(dataset.records(names), PORTS)
        return records.groupBy(SOURCE_FILE_COLUMN, *key_types).agg(
            F.count("*").alias("arrival_count"),
            F.count(valid_day_or_null("depdate", MAX_DEPARTURE_DAY)).alias(
                "departure_count"
            ),
            F.lit(1).cast("bigint").alias("file_count"),
            F.col(SOURCE_FILE_COLUMN).alias("last_file"),
        )

    _merge_deliveries(table, dataset.deliveries, names, compute_totals)
    return table.read()
