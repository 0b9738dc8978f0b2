"""Mine association rules between the values of a few columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.runtime.scratch import materialize


def _frequent_itemsets(
    counts_df: DataFrame, columns: Sequence[str], min_count: int
) -> DataFrame:
    """Return ``items`` and support count ``n`` for itemsets found in at least ``min_count`` rows.

    Builds a cube one column at a time: each step keeps the non-null cells and adds subtotals over
    that column. Rows are at most doubled before being reaggregated, rather than expanded to all
    subsets at once. In the finished cube, null marks a column that is not in the itemset.
    """
    for name in columns:
        rollup_expr = F.explode(F.expr(f"array_distinct(array(`{name}`, NULL))"))
        counts_df = (
            counts_df.withColumn(name, rollup_expr)
            .groupBy(*columns)
            .agg(F.sum("n").alias("n"))
        )
    items = F.array(*(F.expr(f"'{name}=' || string(`{name}`)") for name in columns))
    itemsets_df = counts_df.filter(F.col("n") >= min_count).select(
        F.array_compact(items).alias("items"), "n"
    )
    return itemsets_df.filter("size(items) > 0")


def association_rules(
    df: DataFrame, columns: Sequence[str], min_support: float, min_confidence: float
) -> DataFrame:
    """Return rules of the form ``a=1 & b=x`` => ``c=2``, with exact support, confidence and lift.

    Each row has one item per non-null column. Each set of columns has at most
    1 / ``min_support`` frequent itemsets regardless of data size, and the rules are derived
    from those alone.
    """
    counts_df = materialize(
        df.groupBy(*columns).agg(F.count("*").alias("n")), "combinations"
    )
    (total_rows,) = counts_df.selectExpr("coalesce(sum(n), 0)").first()
    min_count = math.ceil(Decimal(str(min_support)) * total_rows)
    itemsets_df = materialize(
        _frequent_itemsets(counts_df, columns, min_count), "itemsets"
    )
    return (
        itemsets_df.selectExpr(
            "items", "explode(items) AS consequent", "n AS support_count"
        )
        .withColumn("given", F.array_remove("items", F.col("consequent")))
        .withColumn("then", F.array("consequent"))
        .join(itemsets_df.toDF("given", "given_count"), "given")
        .join(itemsets_df.toDF("then", "then_count"), "then")
        .selectExpr(
            "array_join(given, ' & ') AS antecedent",
            "consequent",
            "support_count",
            "support_count / given_count AS confidence",
            f"support_count / given_count / (then_count / {total_rows}) AS lift",
        )
        .filter(F.col("confidence") >= min_confidence)
    )
