"""Count series indexed by integer positions, such as day or month numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    counts_df: DataFrame,
    series_cols: Sequence[str],
    position_col: str,
    first: int,
    last: int,
) -> DataFrame:
    """Fill gaps so that every series has a row for each position from ``first`` through ``last``.

    ``counts_df`` must have at most one row per series and position, all within that range, which
    bounds the window partition size. Its other columns are set to 0 in the added rows.
    """
    window = Window.partitionBy(*series_cols).orderBy(position_col)
    start = F.when(F.isnull(F.lag(position_col).over(window)), first).otherwise(
        F.col(position_col)
    )
    end = F.lead(position_col, default=last + 1).over(window) - 1
    spans_df = counts_df.withColumn("_span", F.sequence(start, end))
    is_original_row = F.col("_position") == F.col(position_col)
    value_cols = [
        name for name in counts_df.columns if name not in (*series_cols, position_col)
    ]
    return spans_df.withColumn("_position", F.explode("_span")).select(
        *series_cols,
        F.col("_position").alias(position_col),
        *(
            F.when(is_original_row, F.col(name)).otherwise(0).alias(name)
            for name in value_cols
        ),
    )
