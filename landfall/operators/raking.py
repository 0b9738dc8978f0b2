"""Iterative proportional fitting: weights that make a sample match known totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.runtime.scratch import materialize

PASSES_PER_JOB = 4


def rake(
    df: DataFrame,
    margins: Sequence[str],
    target_col: str,
    weight_col: str,
    num_passes: int,
) -> DataFrame:
    """Scale ``weight_col`` to match the marginal totals of ``target_col``, one margin at a time.

    ``df`` is the contingency table, with one row per combination of margin values. All records in
    a cell share one scaling factor, so the passes never read the underlying records. Margin values
    with zero total weight are left unchanged.
    """
    other_cols = [name for name in df.columns if name != weight_col]
    for pass_number in range(1, num_passes + 1):
        for margin in margins:
            window = f"OVER (PARTITION BY `{margin}`)"
            factor = f"try_divide(sum(`{target_col}`) {window}, sum(`{weight_col}`) {window})"
            df = df.selectExpr(
                *other_cols,
                f"`{weight_col}` * coalesce({factor}, 1D) AS `{weight_col}`",
            )
        if pass_number % PASSES_PER_JOB == 0:
            df = materialize(df, "weights")
    return df
