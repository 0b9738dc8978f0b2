"""Jobs that load deliveries into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.model import SOURCE_FILE_COLUMN
from landfall.runtime.scratch import new_scratch_path
from landfall.sources.code_lists import CodeLists
from landfall.sources.dataset import Arrivals, Source, open_arrivals
from landfall.sources.deliveries import CSV, DeliveryFolder, SasArchive
from landfall.sources.export import export_deliveries
from landfall.sources.tables import read_table
from landfall.warehouse.loader import StarLoader
from landfall.warehouse.star import Warehouse

# Delivery for the highest-volume month; the default input for single-file jobs.
PEAK_DELIVERY = "arrivals_2016_08.sas7bdat"


def open_loader(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> StarLoader:
    """Create a loader that reads from ``source`` and writes to the warehouse in ``output_dir``."""
    dataset = open_arrivals(spark, source)
    warehouse = Warehouse(
        spark, output_dir or new_scratch_path(spark, "star"), dataset.star
    )
    return StarLoader(dataset.deliveries, dataset.dimensions, warehouse)


def star_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load all deliveries and code lists into a validated star schema and return the fact table.

    Duplicates and rows with a null key are dropped, unknown codes are mapped to default members,
    and day numbers are converted to dates. The dimensions, calendar, quality reports and reconciled
    row counts are written alongside the fact table. Use ``open_folders`` to build a source from an
    input directory, a code list directory and a run date.
    """
    loader = open_loader(spark, source, output_dir)
    loader.run()
    return loader.warehouse.read_fact()


def star_load_one_file(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    name: str = PEAK_DELIVERY,
) -> DataFrame:
    """Load one delivery, preserving any others already loaded, and return its fact rows."""
    loader = open_loader(spark, source, output_dir)
    loader.run([name])
    return loader.warehouse.read_fact([name])


def star_load_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the text deliveries in ``data_dir`` to CSV and load them into the star schema."""
    export_dir = new_scratch_path(spark, "deliveries")
    aliases = export_deliveries(
        read_table(spark, data_dir, "arrivals_text"), export_dir, CSV
    )
    deliveries = DeliveryFolder(spark, export_dir, multiline_csv=True, aliases=aliases)
    dataset = Arrivals(deliveries, CodeLists.from_tables(spark, data_dir))
    return star_load(spark, dataset, output_dir)


def sas_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the SAS7BDAT files in ``data_dir`` using their embedded schemas, and load them.

    Returns the fact table, like :func:`star_load`.
    """
    deliveries = SasArchive(read_table(spark, data_dir, "arrival_files"))
    dataset = Arrivals(deliveries, CodeLists.from_tables(spark, data_dir))
    return star_load(spark, dataset, output_dir)


def completeness_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load all deliveries and report read, written, null-key and duplicate row counts per file."""
    loader = open_loader(spark, source, output_dir)
    loader.load(None)
    return loader.warehouse.finished_loads().selectExpr(
        SOURCE_FILE_COLUMN,
        "rec_read",
        "null_key_rows",
        "repeated_rows",
        "rec_saved",
        "rec_saved = rec_read AS complete",
    )


def read_months(
    warehouse: Warehouse, year: int, first_month: int, last_month: int
) -> DataFrame:
    """Read the fact rows for a range of reporting months, pruning all other partitions."""
    partition_filter = (F.col("i94yr") == year) & F.col("i94mon").between(
        first_month, last_month
    )
    return warehouse.read_fact().filter(partition_filter)


def saved_month_read(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    year: int = 2016,
    first_month: int = 6,
    last_month: int = 8,
) -> DataFrame:
    """Load the fact table, then read IDs and dates for a month range as a downstream user would."""
    loader = open_loader(spark, source, output_dir)
    loader.load_fact()
    return read_months(loader.warehouse, year, first_month, last_month).select(
        "cicid",
        "i94yr",
        "i94mon",
        "arr_date",
        "dep_date",
        "insnum",
        "admnum",
        SOURCE_FILE_COLUMN,
    )
