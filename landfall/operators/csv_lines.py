"""Parse CSV files stored as a table of lines: ``source_file``, ``line_no`` and ``line_text``.

A file's lines are never collected into one task. Each header is aggregated to one row and joined
back, so a large file is parsed in parallel across the partitions that hold its lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import (
    ascii_lower,
    split_csv_fields,
    csv_value,
    is_well_formed,
)
from landfall.model import SOURCE_FILE_COLUMN
from landfall.runtime.scratch import materialize

REJECT_REASONS = ("malformed", "short", "long")


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line number, lowercase column ``names`` and data line counts.

    ``names`` is null if the header has malformed quoting, and empty if the header is empty.
    """
    files_df = lines_df.groupBy(SOURCE_FILE_COLUMN).agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header"),
        F.expr("count(*) - 1 AS data_lines"),
        F.expr("count_if(line_text = '') AS empty_lines"),
    )
    names = F.when(F.col("header") == "", F.array()).otherwise(
        split_csv_fields(ascii_lower("header"))
    )
    headers_df = files_df.withColumn("names", names).selectExpr(
        SOURCE_FILE_COLUMN,
        "header_no",
        "names",
        "coalesce(array_size(names), 0) AS header_fields",
        "data_lines",
        "empty_lines - if(header = '', 1, 0) AS empty_lines",
    )
    return materialize(headers_df, "headers")


def _parse_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Split the non-empty lines after the header into ``fields``."""
    data_df = lines_df.join(headers_df, SOURCE_FILE_COLUMN).filter(
        "line_no > header_no"
    )
    return data_df.filter("line_text != ''").withColumn(
        "fields", split_csv_fields(F.col("line_text"))
    )


def parse_lines(
    lines_df: DataFrame, headers_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Extract ``columns`` as strings from each well-formed line. Missing values are null."""
    positions = F.array(*(F.array_position("names", name.lower()) for name in columns))
    headers_df = headers_df.filter("names IS NOT NULL").select(
        SOURCE_FILE_COLUMN, "header_no", positions.cast("array<int>").alias("positions")
    )
    value_exprs = (
        csv_value(F.expr(f"get(fields, positions[{index}] - 1)")).alias(name)
        for index, name in enumerate(columns)
    )
    valid_df = _parse_data_lines(lines_df, headers_df).filter(
        is_well_formed(F.col("line_text"))
    )
    return valid_df.select(SOURCE_FILE_COLUMN, "line_no", *value_exprs)


def broken_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return lines with malformed quoting or a field count that differs from the header's."""
    num_fields = F.array_size("fields")
    reason = (
        F.when(F.isnull("fields"), "malformed")
        .when(num_fields < F.col("header_fields"), "short")
        .otherwise("long")
    )
    rejected_df = _parse_data_lines(lines_df, headers_df).filter(
        ~num_fields.eqNullSafe(F.col("header_fields"))
    )
    return rejected_df.select(
        SOURCE_FILE_COLUMN, "line_no", reason.alias("reason"), "line_text"
    )


def summarize_layout(
    headers_df: DataFrame, rejected_df: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Return each file's line counts by category and the required columns its header lacks."""
    count_exprs = {
        f"{reason}_lines": f"count_if(reason = '{reason}')" for reason in REJECT_REASONS
    }
    reject_counts_df = rejected_df.groupBy(SOURCE_FILE_COLUMN).agg(
        *(F.expr(count_expr).alias(name) for name, count_expr in count_exprs.items())
    )
    header_cols = F.coalesce("names", F.array())
    missing_cols = F.array_except(
        F.lit(sorted(name.lower() for name in required_cols)), header_cols
    )
    return (
        headers_df.join(reject_counts_df, SOURCE_FILE_COLUMN, "left")
        .fillna(0, list(count_exprs))
        .select(
            SOURCE_FILE_COLUMN,
            "header_fields",
            "data_lines",
            "empty_lines",
            *count_exprs,
            F.array_join(missing_cols, ",").alias("missing_columns"),
        )
    )
