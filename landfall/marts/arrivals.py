"""Arrivals by port, mode, destination, visa type and age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.arrivals import (
    DIMENSIONS,
    MODES,
    PORTS,
    STATES,
    VISA_CATEGORIES,
    VISA_TYPES,
)
from landfall.marts.measures import admissions, age_band, arrival_count
from landfall.marts.source import StarSource, open_star
from landfall.model import SOURCE_FILE_COLUMN, Dimension
from landfall.operators.ranking import share_of_group


def _count_monthly_arrivals_by(
    spark: SparkSession, source: StarSource, dimension: Dimension
) -> DataFrame:
    star = open_star(spark, source)
    counts = (
        star.keyed(dimension)
        .groupBy("i94yr", "i94mon", dimension.key)
        .agg(arrival_count())
    )
    return star.dimensions.with_labels(counts, dimension).select(
        "i94yr",
        "i94mon",
        *dimension.types,
        "arrival_count",
        share_of_group("arrival_count", "i94yr", "i94mon").alias("share"),
    )


def arrivals_by_port(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count arrivals per reporting month and port of entry, with each port's monthly share."""
    return _count_monthly_arrivals_by(spark, source, PORTS)


def arrivals_by_mode(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count arrivals per reporting month and mode of transport, with each mode's monthly share."""
    return _count_monthly_arrivals_by(spark, source, MODES)


def arrivals_by_destination(spark: SparkSession, source: StarSource) -> DataFrame:
    """Rank all states by arrivals, including those with none, and count their distinct visitors."""
    star = open_star(spark, source)
    counts = star.keyed(STATES).groupBy(STATES.key).agg(arrival_count(), admissions())
    states = counts.join(star.dimensions.keys(STATES), STATES.key, "full_outer").fillna(
        0
    )
    # An unpartitioned window is safe here because there is only one row per state.
    rank = F.rank().over(Window.orderBy(F.desc("arrival_count")))
    return star.dimensions.with_labels(states, STATES).select(
        *STATES.types, "arrival_count", "admissions", rank.alias("state_rank")
    )


def arrivals_by_visa_type(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count arrivals per year, visa category and visa type, with each type's category share."""
    star = open_star(spark, source)
    category_keys = ["i94yr", VISA_CATEGORIES.key]
    records = star.keyed(VISA_CATEGORIES, VISA_TYPES)
    counts = records.groupBy(*category_keys, VISA_TYPES.key).agg(arrival_count())
    return star.dimensions.with_labels(counts, VISA_CATEGORIES, VISA_TYPES).select(
        *category_keys,
        VISA_TYPES.key,
        "category_name",
        "visa_name",
        "arrival_count",
        share_of_group("arrival_count", *category_keys).alias("category_share"),
    )


def arrivals_by_age(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count arrivals per year, ten-year age band and gender. Invalid ages get a null band."""
    records = open_star(spark, source).keyed().withColumn("age_band", age_band())
    group_keys = ["i94yr", "age_band", "gender"]
    mean_age = F.expr("avg(if(age_band IS NULL, NULL, i94bir)) AS mean_age")
    counts = records.groupBy(*group_keys).agg(arrival_count(), mean_age)
    share = share_of_group("arrival_count", "i94yr").alias("share")
    return counts.select(*group_keys, "arrival_count", share, "mean_age")


def arrivals_cube(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count arrivals for all 32 grouping sets of port, mode, destination, visa type and age band.

    Null means "all", so an unknown age is band -1. ``rolled_up`` is a bitmask of the null columns.
    Records are pre-aggregated at the finest grain, so only aggregated rows are expanded 32 times.
    """
    dimensions = (PORTS, MODES, STATES, VISA_TYPES)
    group_keys = [*(dimension.key for dimension in dimensions), "age_band"]
    records = open_star(spark, source).keyed(*dimensions)
    records = records.withColumn("age_band", F.coalesce(age_band(), F.lit(-1)))
    counts = records.groupBy(*group_keys).count()
    return counts.cube(*group_keys).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("arrival_count"),
    )


def labelled_arrivals(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return a denormalised extract for analysts, with labels replacing the six dimension keys."""
    star = open_star(spark, source)
    return star.dimensions.with_labels(star.keyed(*DIMENSIONS), *DIMENSIONS).select(
        "cicid",
        SOURCE_FILE_COLUMN,
        "state_name",
        "country_name",
        "region_name",
        "mode_name",
        "category_name",
        "visa_name",
        "location",
    )
