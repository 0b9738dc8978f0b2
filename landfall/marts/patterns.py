"""Association rule mining over trip attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.rules import association_rules
from landfall.sources.dataset import Source, open_arrivals

TRAVEL_COLUMNS = ("i94addr", "i94mode", "i94port", "i94res", "visatype")


def travel_pattern_rules(
    spark: SparkSession,
    source: Source,
    min_support: float = 0.005,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules from raw trip codes, such as (country, port) -> destination state."""
    records = open_arrivals(spark, source).records()
    return association_rules(records, TRAVEL_COLUMNS, min_support, min_confidence)
