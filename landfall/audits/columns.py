"""Profiling of raw columns and drift detection between source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.arrivals import COLUMNS, DIMENSIONS
from landfall.functions.numbers import INTEGER_BITS, is_numeral, parse_integer_part
from landfall.model import SOURCE_FILE_COLUMN
from landfall.operators.frames import from_dicts
from landfall.operators.joins import isolate_for_skew_join
from landfall.operators.profile import value_counts
from landfall.runtime.scratch import materialize
from landfall.runtime.tasks import bounded_tasks
from landfall.sources.dataset import Source, open_arrivals
from landfall.sources.tables import read_table

CAST_OUTCOMES = ("missing", "junk", "overflow", "truncated", "clean")


def _classify_cast_outcome(column: str, sql_type: str) -> Column:
    """Return the ``CAST_OUTCOMES`` index for casting a string column to ``sql_type``."""
    return (
        F.when(F.expr(f"`{column}` IS NULL OR trim(`{column}`) = ''"), 0)
        .when(~is_numeral(column), 1)
        .when(F.isnull(parse_integer_part(column, sql_type)), 2)
        .when(F.rlike(column, F.lit(r"\.0*+[1-9]")), 3)
        .otherwise(4)
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that casting would lose, truncate or keep, per text file and numeric column."""
    numeric_types = {
        name: sql_type for name, sql_type in COLUMNS.items() if sql_type in INTEGER_BITS
    }
    outcomes = read_table(spark, data_dir, "arrivals_text").withColumns(
        {
            name: _classify_cast_outcome(name, sql_type)
            for name, sql_type in numeric_types.items()
        }
    )
    count_exprs = (
        f"count_if(outcome = {i}) AS n_{name}" for i, name in enumerate(CAST_OUTCOMES)
    )
    return (
        outcomes.unpivot(
            SOURCE_FILE_COLUMN, list(numeric_types), "column_name", "outcome"
        )
        .groupBy(SOURCE_FILE_COLUMN, "column_name")
        .agg(*map(F.expr, count_exprs))
    )


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column over all raw rows: null count, distinct count, length range and mode."""
    rows = open_arrivals(spark, source).rows()
    profile = (
        value_counts(rows, list(COLUMNS))
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_values"),
            F.expr("min(length(value)) AS min_length"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min(if(value IS NULL, NULL, struct(-count AS rarity, value))) AS top"
            ),
        )
        .join(_build_column_names_df(spark), "column_name", "right")
        .selectExpr("*", "top.value AS top_value", "-top.rarity AS top_count")
        .drop("top")
        .fillna(0, ["null_count", "distinct_values", "top_count"])
    )
    with bounded_tasks(spark, rows):
        return materialize(profile, "profile")


def _build_column_names_df(spark: SparkSession) -> DataFrame:
    return from_dicts(
        spark, ({"column_name": name} for name in COLUMNS), {"column_name": "string"}
    )


def delivery_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure distribution drift in each code column between consecutive source files.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint
    ones. A spike, or many new or lost values, suggests a changed or broken feed.
    """
    records = open_arrivals(spark, source).records()
    columns = [dimension.raw for dimension in DIMENSIONS]
    with bounded_tasks(spark, records):
        counts = materialize(
            value_counts(records, columns, SOURCE_FILE_COLUMN), "value-counts"
        )
    file_order_window = Window.partitionBy("column_name").orderBy(SOURCE_FILE_COLUMN)
    adjacent_files = {
        "previous_file": F.lag(SOURCE_FILE_COLUMN).over(file_order_window),
        "next_file": F.lead(SOURCE_FILE_COLUMN).over(file_order_window),
    }
    file_totals = counts.groupBy(SOURCE_FILE_COLUMN, "column_name").agg(
        F.sum("count").alias("total")
    )
    counts_with_totals = counts.join(
        isolate_for_skew_join(file_totals.withColumns(adjacent_files)),
        [SOURCE_FILE_COLUMN, "column_name"],
    )

    # Emit each relative frequency twice: as this file's value and as the next file's baseline.
    comparison_keys = [SOURCE_FILE_COLUMN, "column_name", "previous_file"]
    stack_expr = f"""stack(2, {SOURCE_FILE_COLUMN}, previous_file, count / total, 0D,
                         next_file, {SOURCE_FILE_COLUMN}, 0D, count / total)
                AS ({SOURCE_FILE_COLUMN}, previous_file, now, before)"""
    return (
        counts_with_totals.selectExpr("column_name", "value", stack_expr)
        .dropna(subset=comparison_keys)
        .groupBy(*comparison_keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy(*comparison_keys)
        .agg(
            F.expr("least(sum(abs(now - before)) / 2, 1D) AS distance"),
            F.expr("count_if(before = 0) AS new_values"),
            F.expr("count_if(now = 0) AS lost_values"),
        )
    )
