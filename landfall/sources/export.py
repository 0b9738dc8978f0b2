"""Export tables in the suppliers' file formats for sharing or replay."""

from __future__ import annotations

import re
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.model import SOURCE_FILE_COLUMN
from landfall.runtime import filesystem
from landfall.runtime.session import run_concurrently
from landfall.runtime.tasks import bounded_tasks
from landfall.sources.code_lists import CodeLists
from landfall.sources.csv_files import csv_writer
from landfall.sources.deliveries import CSV, DeliveryTable
from landfall.sources.tables import CODE_LISTS


def delivery_file_name(name: str, index: int, file_format: str) -> str:
    """Return ``name`` if it is a safe file name for the format, else a sanitized, numbered one."""
    sanitized = re.sub(r"^_|[^\w.-]", "-", name, flags=re.ASCII)[:200]
    if sanitized == name and name.endswith(f".{file_format}"):
        return name
    return f"{sanitized}~{index}.{file_format}"


def export_deliveries(
    raw_df: DataFrame, output_dir: str, file_format: str
) -> dict[str, str]:
    """Write each ``source_file`` of a table to ``output_dir`` as a CSV or Parquet delivery.

    Each delivery is a directory of part files, so large ones are written and read in parallel.
    Returns a mapping of file name to delivery name, for use as ``DeliveryFolder.aliases``.
    """
    spark = raw_df.sparkSession
    names = DeliveryTable(raw_df).names()
    delivery_index = F.array_position(
        F.lit(names).cast("array<string>"), F.col(SOURCE_FILE_COLUMN)
    )
    indexed_df = raw_df.withColumn(SOURCE_FILE_COLUMN, delivery_index)
    writer = (
        csv_writer(indexed_df)
        if file_format == CSV
        else indexed_df.write.format(file_format)
    )
    staging_dir = filesystem.join(output_dir, f".export-{uuid.uuid4().hex}")
    with bounded_tasks(spark):
        writer.partitionBy(SOURCE_FILE_COLUMN).save(staging_dir)

    aliases = {}
    for index, name in enumerate(names, start=1):
        file_name = delivery_file_name(name, index, file_format)
        partition_dir = filesystem.join(staging_dir, f"{SOURCE_FILE_COLUMN}={index}")
        filesystem.move(spark, partition_dir, filesystem.join(output_dir, file_name))
        aliases[file_name] = name
    return aliases


def export_code_lists(
    spark: SparkSession, code_lists: CodeLists, output_dir: str
) -> None:
    """Write the seven code lists to ``output_dir`` in the layout ``CodeLists.from_csv`` expects."""

    def write_code_list(name: str) -> None:
        csv_writer(code_lists.table(name)).save(
            filesystem.join(output_dir, f"{name}.csv")
        )

    run_concurrently(spark, (partial(write_code_list, name) for name in CODE_LISTS))
