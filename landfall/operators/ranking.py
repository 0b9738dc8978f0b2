"""Top-N rows and share of total within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every input task before the shuffle, so a group may be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return a count as a fraction of its group total. Intended for pre-aggregated rows."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))
