"""Cast raw data to a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import INTEGER_BITS, float_to_integer, text_to_integer


def _cast_column(name: str, source_type: str | None, target_type: str) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    if target_type in INTEGER_BITS and source_type == "string":
        return text_to_integer(name, target_type)
    if target_type in INTEGER_BITS and source_type in ("float", "double"):
        return float_to_integer(name, target_type)
    return F.col(name).try_cast(target_type)


def cast_columns(raw_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared types. Missing columns and failed casts become null."""
    source_types = {name.lower(): sql_type for name, sql_type in raw_df.dtypes}
    return raw_df.withColumns(
        {
            name: _cast_column(name, source_types.get(name.lower()), target_type)
            for name, target_type in column_types.items()
            if source_types.get(name.lower()) != target_type
        }
    )


def select_typed(raw_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select only the declared columns, in order, cast to their declared types."""
    return cast_columns(raw_df, column_types).select(*column_types)
