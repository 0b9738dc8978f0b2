"""Reports on load-time validation of each record's six code fields and two date fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.model import SOURCE_FILE_COLUMN, CheckedField
from landfall.operators.conform import (
    conform,
    invalid_examples,
    invalid_values,
    is_invalid,
    compute_quality_metrics,
    with_dates,
)
from landfall.runtime.scratch import materialize
from landfall.sources.dataset import Arrivals, Source, open_arrivals


def quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values, incorrect values and remaining nulls per file and field.

    A missing code is validated as its default, so it also counts as incorrect if the default is
    not in the code list.
    """
    data = open_arrivals(spark, source)
    return compute_quality_metrics(
        conform(data.records(), data.star, data.dimensions), data.star
    )


def foreign_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's matched dimension keys before repair, and its unmatched code count."""
    data = open_arrivals(spark, source)
    dimensions = data.star.dimensions
    return data.keyed(*dimensions).selectExpr(
        "cicid",
        SOURCE_FILE_COLUMN,
        *(f"{dim.check} AS {dim.key}" for dim in dimensions),
        " + ".join(f"if({dim.check} IS NULL, 1, 0)" for dim in dimensions)
        + " AS unmatched",
    )


def day_number_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's raw day numbers, their validation results and the derived dates."""
    data = open_arrivals(spark, source)
    day_columns = data.star.days
    return with_dates(data.records(), *day_columns).select(
        "cicid",
        SOURCE_FILE_COLUMN,
        *(day.raw for day in day_columns),
        *(day.check for day in day_columns),
        *(day.output for day in day_columns),
    )


def _find_invalid_values(data: Arrivals, fields: tuple[CheckedField, ...]) -> DataFrame:
    """Find invalid values, filtering before deduplication so only invalid rows are shuffled."""
    rows = conform(data.rows().filter("cicid IS NOT NULL"), data.star, data.dimensions)
    invalid_rows = rows.filter(is_invalid(*fields))
    records = invalid_rows.select(
        *data.star.row_types, *(field.invalid for field in fields)
    ).distinct()
    return invalid_values(records, fields, SOURCE_FILE_COLUMN, "cicid")


def orphan_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return codes missing from their dimension, with usage counts and first and last file."""
    data = open_arrivals(spark, source)
    return (
        _find_invalid_values(data, data.star.dimensions)
        .groupBy("column_name", "raw_value", SOURCE_FILE_COLUMN)
        .count()
        .groupBy("column_name", "raw_value")
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("file_count"),
            F.min(SOURCE_FILE_COLUMN).alias("first_file"),
            F.max(SOURCE_FILE_COLUMN).alias("last_file"),
        )
    )


def invalid_value_sample(
    spark: SparkSession, source: Source, examples: int = 10
) -> DataFrame:
    """Count invalid values per file and column, with the lowest-id records as examples."""
    data = open_arrivals(spark, source)
    invalid_df = materialize(
        _find_invalid_values(data, data.star.fields), "invalid-values"
    )
    group_cols = [SOURCE_FILE_COLUMN, "column_name"]
    totals = invalid_df.groupBy(*group_cols).agg(F.count("*").alias("invalid_count"))
    sample = invalid_examples(invalid_df, "cicid", examples).join(totals, group_cols)
    return sample.select(
        *group_cols, "sample_no", "invalid_count", "cicid", "raw_value"
    )
