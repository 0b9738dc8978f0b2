"""Port of entry traffic: daily trends, anomalies and totals for merged ports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.arrivals import PORTS
from landfall.functions.days import day_to_date, get_year_day_range
from landfall.marts.measures import arrival_count
from landfall.operators.graph import resolve_chains
from landfall.operators.series import fill_gaps
from landfall.sources.code_lists import COLLAPSED
from landfall.sources.dataset import Arrivals, Source, open_arrivals

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826


def daily_port_counts(arrivals: Arrivals, first_day: int, last_day: int) -> DataFrame:
    """Return gap-filled ``arrival_count`` per port and ``arrdate`` for ports active in the range.

    Dates imputed as the first of the month during the load are excluded to avoid false spikes.
    """
    in_range = arrivals.has_arrival_day & F.col("arrdate").between(first_day, last_day)
    counts = (
        arrivals.keyed(PORTS)
        .filter(in_range)
        .groupBy(PORTS.key, "arrdate")
        .agg(arrival_count())
    )
    daily_counts = fill_gaps(counts, [PORTS.key], "arrdate", first_day, last_day)
    return daily_counts.withColumn("arr_date", day_to_date("arrdate"))


def port_daily_trend(
    spark: SparkSession, source: Source, year: int = 2016
) -> DataFrame:
    """Return a year's daily arrivals per port, with 7-day mean, running total and 7-day lag."""
    daily_counts = daily_port_counts(
        open_arrivals(spark, source), *get_year_day_range(year)
    )
    port_window = Window.partitionBy(PORTS.key).orderBy("arrdate")
    return daily_counts.select(
        PORTS.key,
        "arr_date",
        "arrival_count",
        F.avg("arrival_count").over(port_window.rowsBetween(-6, 0)).alias("mean_7d"),
        F.sum("arrival_count").over(port_window).alias("year_to_date"),
        F.lag("arrival_count", 7).over(port_window).alias("week_before"),
    )


def port_volume_anomalies(
    spark: SparkSession, source: Source, year: int = 2016, threshold: float = 3.5
) -> DataFrame:
    """Return the days on which a port's arrival count is an outlier for that port and month.

    The score is a robust z-score, based on medians so that spikes don't distort the baseline. Its
    scale is floored at one arrival; otherwise every arrival at a low-volume port would be flagged.
    """
    daily_counts = daily_port_counts(
        open_arrivals(spark, source), *get_year_day_range(year)
    )
    month_window = Window.partitionBy(PORTS.key, F.month("arr_date"))
    daily_counts = daily_counts.withColumn(
        "usual_count", F.median("arrival_count").over(month_window)
    )
    deviation = F.expr("arrival_count - usual_count")
    scale = F.greatest(
        F.median(F.abs(deviation)).over(month_window) * MAD_TO_SIGMA, F.lit(1.0)
    )
    anomalies = daily_counts.withColumn("score", deviation / scale).filter(
        F.abs("score") > threshold
    )
    return anomalies.select(
        PORTS.key, "arr_date", "arrival_count", "usual_count", "score"
    )


def collapsed_port_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each listed port to its final successor and total the arrivals per final port.

    A collapsed port's label names its successor in parentheses, which may itself be collapsed.
    Ports whose successor chain contains a cycle get a null final port.
    """
    arrivals = open_arrivals(spark, source)
    parsed_code = F.nullif(
        F.regexp_extract("location", r"\A[^(]*+\(([^)]*+)\)", 1), F.lit("")
    )
    successor = F.min(F.when(F.col("location").contains(COLLAPSED), parsed_code)).alias(
        "successor"
    )
    edges = arrivals.dimensions.listed_ports().groupBy(PORTS.key).agg(successor)
    resolved = resolve_chains(edges, PORTS.key, "successor").withColumnRenamed(
        "end", "final_port_id"
    )

    port_counts = (
        arrivals.records().groupBy("i94port").count().toDF(PORTS.key, "own_arrivals")
    )
    pooled_arrivals = F.sum("own_arrivals").over(Window.partitionBy("final_port_id"))
    return (
        resolved.join(port_counts, PORTS.key, "left")
        .fillna(0, ["own_arrivals"])
        .withColumn(
            "pooled_arrivals", F.when(F.isnotnull("final_port_id"), pooled_arrivals)
        )
    )
