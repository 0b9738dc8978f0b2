"""Measures and grouping expressions shared across marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.numbers import bucketize

MAX_AGE = 120


def age_band() -> Column:
    """Round the visitor's age down to a multiple of ten; null if it is missing or out of range."""
    return bucketize("i94bir", 10, MAX_AGE)


def arrival_count() -> Column:
    """Count records. An entry with two versions in the source counts twice."""
    return F.expr("count(*) AS arrival_count")


def admissions() -> Column:
    """Return the exact distinct visitor count by admission number, excluding 0 (unknown)."""
    return F.expr("count(DISTINCT if(admnum > 0, admnum, NULL)) AS admissions")
