"""Profile the value frequencies of several columns in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import INTEGER_BITS


def value_counts(df: DataFrame, columns: Sequence[str], *group_cols: str) -> DataFrame:
    """Count the occurrences of each value, including null, per group and column.

    Returns ``group_cols``, ``column_name``, ``value`` as a string, and ``count``. All columns share
    one scan and one shuffle. Columns are identified by index and integers are cast to strings only
    after aggregation, which avoids per-row string processing.
    """
    column_types = dict(df.dtypes)
    stack_args = (
        (
            f"{index}, cast(`{name}` AS bigint), cast(NULL AS string)"
            if column_types[name] in INTEGER_BITS
            else f"{index}, cast(NULL AS bigint), cast(`{name}` AS string)"
        )
        for index, name in enumerate(columns)
    )
    stack_expr = (
        f"stack({len(columns)}, {', '.join(stack_args)}) AS (_column, _integer, _text)"
    )
    unpivoted_df = df.selectExpr(*group_cols, stack_expr)
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    return counts_df.select(
        *group_cols,
        F.get(F.lit(list(columns)), F.col("_column")).alias("column_name"),
        F.expr("coalesce(_text, cast(_integer AS string)) AS value"),
        "count",
    )
