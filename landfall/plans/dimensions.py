"""Jobs that build and repair the dimension tables, including the calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import PORTS, build_arrivals_star
from landfall.model import SOURCE_FILE_COLUMN, Dimension
from landfall.operators.conform import with_dates
from landfall.operators.frames import union_all
from landfall.runtime.scratch import materialize, new_scratch_path
from landfall.sources.code_lists import CodeLists
from landfall.sources.dataset import Source, open_arrivals, open_code_lists
from landfall.sources.export import export_code_lists
from landfall.warehouse.integrity import insert_default_members
from landfall.warehouse.loader import save_dimensions
from landfall.warehouse.star import Warehouse


def _open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(
        spark, output_dir or new_scratch_path(spark, "star"), build_arrivals_star()
    )


def ports_merge(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the ports dimension from the agency's list, enriched by the airport catalogue.

    The catalogue adds missing ports and corrects labels. The row count and null key count are
    written to ``reports/ports_merge``.
    """
    ports = materialize(open_code_lists(spark, source).read(PORTS), "ports")
    counts = ports.selectExpr(
        "count(*) AS rows", f"count_if({PORTS.key} IS NULL) AS null_keys"
    )
    _open_warehouse(spark, output_dir).save_report("ports_merge", counts)
    return ports


def dimension_build(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export the code lists to CSV, load them into dimension tables, and return all members."""
    export_dir = new_scratch_path(spark, "code-lists")
    export_code_lists(spark, open_code_lists(spark, source), export_dir)
    warehouse = _open_warehouse(spark, output_dir)
    save_dimensions(CodeLists.from_csv(spark, export_dir), warehouse)

    def read_members(dimension: Dimension) -> DataFrame:
        label, detail, *_ = (*dimension.labels, F.lit(None).cast("string"))
        dim_df = warehouse.dimension(dimension).read()
        members = dim_df.select(F.lit(dimension.name), dimension.key, label, detail)
        return members.toDF("dimension", "member_id", "label", "detail")

    return union_all(map(read_members, warehouse.star.dimensions))


def load_attributes(
    spark: SparkSession, code_lists_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV code lists into dimension tables and return their attributes in long format.

    Columns are inferred from the CSV headers on load, and from the output files on read.
    """
    warehouse = _open_warehouse(spark, output_dir)
    save_dimensions(CodeLists.from_csv(spark, code_lists_dir), warehouse)

    def read_attributes(dimension: Dimension) -> DataFrame:
        long_df = warehouse.read_dimension(dimension).unpivot(
            dimension.key, None, "name", "value"
        )
        attributes = long_df.select(F.lit(dimension.name), "*")
        return attributes.toDF("dimension", "member_id", "attribute", "attribute_value")

    return (
        union_all(map(read_attributes, warehouse.star.dimensions)).dropna().distinct()
    )


def unknown_member_repair(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the dimensions, insert any missing default members, and return all dimension keys."""
    warehouse = _open_warehouse(spark, output_dir)
    save_dimensions(open_code_lists(spark, source), warehouse)
    repaired_dims = insert_default_members(warehouse)

    def read_keys(dimension: Dimension) -> DataFrame:
        is_added = (F.col(dimension.key) == dimension.default) & F.lit(
            dimension in repaired_dims
        )
        dim_df = warehouse.dimension(dimension).read()
        keys = dim_df.select(F.lit(dimension.name), dimension.key, is_added)
        return keys.toDF("dimension", "member_id", "added")

    return union_all(map(read_keys, warehouse.star.dimensions)).distinct()


def calendar_build(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the calendar incrementally by appending each delivery's new arrival dates.

    The deliveries are scanned once; only the small set of distinct dates is materialized for the
    appends.
    """
    dataset = open_arrivals(spark, source)
    warehouse = _open_warehouse(spark, output_dir)
    arrivals = with_dates(
        dataset.rows().filter("cicid IS NOT NULL"), *dataset.star.days
    )
    dates = materialize(
        arrivals.select(SOURCE_FILE_COLUMN, "arr_date").distinct(), "dates"
    )
    for (file_name,) in sorted(dates.select(SOURCE_FILE_COLUMN).distinct().collect()):
        warehouse.extend_calendar(dates.filter(F.col(SOURCE_FILE_COLUMN) == file_name))
    return warehouse.calendar.read()
