"""CSV I/O for files with a header row, quotes escaped by doubling, and significant whitespace."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import split_csv_fields, csv_value, is_well_formed

FILE_PATH = "_file_path"
MAX_PREVIEW_CHARS = 200


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that loads fields as strings (null if empty) and fails on unescaped quotes.

    Quoted fields may span lines, so files are not splittable across tasks.
    """
    return spark.read.format("csv").options(
        header=True, escape='"', multiLine=True, unescapedQuoteHandling="RAISE_ERROR"
    )


def _lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.text(paths).filter("trim(value) != ''")


def read_header_line(spark: SparkSession, path: str) -> str:
    """Return the first non-blank line, or an empty string if there is none."""
    first_row = _lines(spark, path).first()
    return first_row.value if first_row else ""


def parse_header(header: str) -> list[str]:
    return next(csv.reader([header]))


def scan_by_line(
    spark: SparkSession, paths: Sequence[str], header: str, columns: Iterable[str]
) -> DataFrame:
    """Read the ``columns`` found in ``header`` (case-insensitive) as strings, plus ``FILE_PATH``.

    Each line is parsed as one row, so large files can be split across tasks. Unbalanced quotes
    fail the read: the row may continue on the next line, which would be misread as a new row.
    """
    line = F.col("value")
    path = F.col("_metadata.file_path")
    error_message = F.format_string(
        "%s has a line with broken quotes, or a field that spans lines: %s",
        path,
        F.left(line, F.lit(MAX_PREVIEW_CHARS)),
    )
    is_data_row = F.when(line == header, False).when(is_well_formed(line), True)
    lines_df = _lines(spark, paths).filter(
        is_data_row.otherwise(F.raise_error(error_message))
    )
    header_names = [name.lower() for name in parse_header(header)]
    value_columns = (
        csv_value(F.get("fields", header_names.index(column.lower()))).alias(column)
        for column in columns
        if column.lower() in header_names
    )
    fields_df = lines_df.select(
        split_csv_fields(line).alias("fields"), path.alias(FILE_PATH)
    )
    return fields_df.select(*value_columns, FILE_PATH)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer whose string values round-trip through :func:`csv_reader`."""
    return df.write.format("csv").options(
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
