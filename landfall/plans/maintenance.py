"""Integrity check, repair and compaction jobs for an existing star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import PORTS
from landfall.model import SOURCE_FILE_COLUMN
from landfall.operators.dimensions import Dimensions
from landfall.plans.load import open_loader
from landfall.runtime.scratch import new_scratch_path
from landfall.runtime.session import run_concurrently
from landfall.sources.dataset import Arrivals, Source, open_arrivals
from landfall.warehouse.compaction import compact_fact
from landfall.warehouse.integrity import (
    check_calendar,
    check_foreign_keys,
    insert_members,
    refresh_code_lists,
    rekey_fact,
)
from landfall.warehouse.loader import StarLoader, save_dimensions
from landfall.warehouse.preview import preview_changes
from landfall.warehouse.star import Warehouse


def _save_tables(loader: StarLoader) -> None:
    write_dimensions = partial(save_dimensions, loader.dimensions, loader.warehouse)
    run_concurrently(loader.warehouse.spark, [loader.load_fact, write_dimensions])


def star_integrity_check(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the fact and dimension tables, then check referential integrity on the output files.

    Foreign keys are orphaned when a dimension is missing its default member.
    """
    loader = open_loader(spark, source, output_dir)
    _save_tables(loader)
    return check_foreign_keys(loader.warehouse)


def calendar_integrity_check(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load pending deliveries and check that the calendar has each arrival date exactly once."""
    loader = open_loader(spark, source, output_dir)
    loader.load_pending()
    return check_calendar(loader.warehouse)


def _save_with_listed_ports(
    spark: SparkSession, dataset: Arrivals, output_dir: str | None
) -> Warehouse:
    """Write a star schema with only the ports dimension, built without the airport catalogue."""
    star = dataset.star.with_dimensions(PORTS)
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "star"), star)
    agency_dimensions = Dimensions(lambda _: dataset.dimensions.listed_ports())
    _save_tables(StarLoader(dataset.deliveries, agency_dimensions, warehouse))
    return warehouse


def dimension_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the fact table with agency ports only, then preview the airport catalogue's changes.

    Returns each port that would be inserted or relabelled, with the fact records it affects.
    """
    dataset = open_arrivals(spark, source)
    return preview_changes(
        _save_with_listed_ports(spark, dataset, output_dir), dataset.dimensions
    )


def late_member_rekey(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the fact table with agency ports only, insert late-arriving catalogue ports, and rekey.

    Returns the records reassigned from the default port to their actual port.
    """
    dataset = open_arrivals(spark, source)
    warehouse = _save_with_listed_ports(spark, dataset, output_dir)
    insert_members(warehouse, PORTS, dataset.dimensions.members(PORTS))
    return rekey_fact(warehouse).selectExpr(
        "cicid",
        SOURCE_FILE_COLUMN,
        "i94yr",
        "i94mon",
        "old_key AS old_port_id",
        "new_key AS port_id",
    )


def refresh_and_verify(warehouse: Warehouse, new_dimensions: Dimensions) -> DataFrame:
    """Refresh the code lists and return the changed keys as read back from the fact table."""
    changed_keys = refresh_code_lists(warehouse, new_dimensions, read_back=True)
    return changed_keys.select(
        "cicid", SOURCE_FILE_COLUMN, "key_column", "old_key", "new_key"
    )


def fact_compaction(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON fact table, compact it to a verified Parquet copy, and compare by month."""
    loader = open_loader(spark, source, output_dir)
    loader.load_fact()
    metrics = {
        "departure_count": F.count("dep_date"),
        "last_departure": F.max("dep_date"),
    }
    return compact_fact(loader.warehouse, metrics).select(
        "i94yr",
        "i94mon",
        "rows_before",
        "rows_after",
        *metrics,
        "files_before",
        "files_after",
    )
