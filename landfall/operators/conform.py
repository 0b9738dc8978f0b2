"""Conform a fact table to its dimensions and compute data quality metrics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.days import (
    check_day,
    day_to_date,
    month_start,
    valid_day_or_null,
)
from landfall.model import SOURCE_FILE_COLUMN, CheckedField, DayColumn, StarSchema
from landfall.operators.dimensions import Dimensions
from landfall.operators.keys import distinct_keyed_rows
from landfall.operators.ranking import top_n_per_group

QUALITY_METRICS = ("null_before", "incorrect", "null_after")


def with_dates(df: DataFrame, *day_columns: DayColumn) -> DataFrame:
    """Add a validation column and a date column for each day-number column."""
    columns = {}
    for day in day_columns:
        date = day_to_date(valid_day_or_null(day.raw, day.last_day))
        columns[day.check] = check_day(day.raw, day.last_day)
        columns[day.output] = (
            F.coalesce(date, month_start(*day.fallback)) if day.fallback else date
        )
    return df.withColumns(columns)


def conform(df: DataFrame, star: StarSchema, dimensions: Dimensions) -> DataFrame:
    """Validate and repair a typed batch or streaming DataFrame without adding or dropping rows.

    The result holds each field's raw value, audit columns and repaired value, so the fact and all
    its audits are projections of one DataFrame. Unselected columns are pruned and never computed.
    """
    audit_exprs = (
        audit_expr
        for field in star.fields
        for audit_expr in (
            f"if(`{field.raw}` IS NULL, true, NULL) AS `{field.missing}`",
            f"`{field.check}` IS NULL AS `{field.incorrect}`",
            f"if(`{field.check}` IS NULL, `{field.raw}`, NULL) AS `{field.invalid}`",
        )
    )
    validated_df = with_dates(dimensions.with_keys(df, *star.dimensions), *star.days)
    return validated_df.selectExpr("*", *audit_exprs)


def get_audited_columns(star: StarSchema) -> list[str]:
    """Return the conformed columns required by the stored fact and its reports."""
    audit_columns = (
        (field.missing, field.incorrect, field.invalid) for field in star.fields
    )
    return [*star.fact_types, *chain.from_iterable(audit_columns)]


def is_invalid(*fields: CheckedField) -> Column:
    """Return whether any field holds a value that failed validation. Nulls are not invalid."""
    return F.expr(" OR ".join(f"`{field.invalid}` IS NOT NULL" for field in fields))


def build_date_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct non-null dates in a column with their year, month and day."""
    parts = {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
    }
    return distinct_keyed_rows(df.select(date_col), date_col).withColumns(parts)


def build_quality_aggregates(star: StarSchema) -> list[Column]:
    """Build aggregates for each field's quality metrics over conformed rows with a non-null key."""
    return [
        F.count_if(F.isnotnull(star.key) & condition).alias(f"{metric}_{field.raw}")
        for field in star.fields
        for metric, condition in zip(
            QUALITY_METRICS,
            (F.col(field.missing), F.col(field.incorrect), F.isnull(field.output)),
        )
    ]


def summarise_quality_metrics(aggregates_df: DataFrame, star: StarSchema) -> DataFrame:
    """Sum the missing, incorrect and missing-after-repair counts per file and field.

    ``aggregates_df`` holds full or partial per-file results of :func:`build_quality_aggregates`.
    """
    per_field = (
        F.struct(
            F.lit(field.name).alias("field"),
            F.lit(field.raw).alias("column_name"),
            *(
                F.sum(f"{metric}_{field.raw}").alias(metric)
                for metric in QUALITY_METRICS
            ),
        )
        for field in star.fields
    )
    counts_df = aggregates_df.groupBy(SOURCE_FILE_COLUMN).agg(
        F.array(*per_field).alias("fields")
    )
    return counts_df.select(SOURCE_FILE_COLUMN, F.inline("fields"))


def compute_quality_metrics(conformed_df: DataFrame, star: StarSchema) -> DataFrame:
    """Compute :func:`summarise_quality_metrics` by field name in one pass over conformed rows."""
    aggregates_df = conformed_df.groupBy(SOURCE_FILE_COLUMN).agg(
        *build_quality_aggregates(star)
    )
    return summarise_quality_metrics(aggregates_df, star).drop("column_name")


def invalid_values(
    conformed_df: DataFrame, fields: Sequence[CheckedField], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per invalid value, with ``id_cols``, ``column_name`` and ``raw_value``."""
    value_exprs = (f"string(`{field.invalid}`) AS `{field.raw}`" for field in fields)
    invalid_df = conformed_df.filter(is_invalid(*fields)).selectExpr(
        *id_cols, *value_exprs
    )
    return invalid_df.unpivot(list(id_cols), None, "column_name", "raw_value").dropna(
        subset="raw_value"
    )


def invalid_examples(invalid_df: DataFrame, key: str, max_examples: int) -> DataFrame:
    """Return the :func:`invalid_values` rows with the lowest keys per file and column."""
    group_cols = [SOURCE_FILE_COLUMN, "column_name"]
    return top_n_per_group(
        invalid_df, group_cols, [key, "raw_value"], max_examples, "sample_no"
    )
