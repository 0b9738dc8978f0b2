"""Marts that need only conformed columns can read a persisted star schema instead of raw files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from landfall.sources.dataset import Arrivals, Source, open_arrivals
from landfall.warehouse.star import Warehouse

StarSource = Source | Warehouse


def open_star(spark: SparkSession, source: StarSource) -> Arrivals | Warehouse:
    """Return a dataset with ``keyed`` records and ``dimensions``. A warehouse skips deduplication."""
    return source if isinstance(source, Warehouse) else open_arrivals(spark, source)
