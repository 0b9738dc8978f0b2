"""Repeat entries and visitor identity resolution based on admission numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.arrivals import MAX_DEPARTURE_DAY
from landfall.functions.days import day_to_date
from landfall.operators.graph import connected_components
from landfall.operators.joins import isolate_for_skew_join
from landfall.runtime.scratch import materialize
from landfall.sources.dataset import Source, open_arrivals


def repeat_entry_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days since the previous entry and the days abroad for each repeat entry.

    Rows are first aggregated to one per visitor and day, so the date range bounds each window
    partition even if a faulty feed gives every record the same admission number. Days abroad are
    negative where stays overlap.
    """
    arrivals = open_arrivals(spark, source)
    departure = (
        f"if(depdate >= arrdate AND depdate <= {MAX_DEPARTURE_DAY}, depdate, NULL)"
    )
    grouped = (
        arrivals.admissions()
        .filter(arrivals.has_arrival_day)
        .groupBy("admnum", "arrdate")
    )
    visitor_window = Window.partitionBy("admnum").orderBy("arrdate")
    entries = grouped.agg(F.expr(f"max({departure}) AS departure")).select(
        "admnum",
        F.row_number().over(visitor_window).alias("entry_no"),
        day_to_date("arrdate").alias("arr_date"),
        (F.col("arrdate") - F.lag("arrdate").over(visitor_window)).alias(
            "days_since_entry"
        ),
        (F.col("arrdate") - F.lag("departure").over(visitor_window)).alias(
            "days_abroad"
        ),
    )
    return entries.filter("entry_no > 1")


def admission_linkage(spark: SparkSession, source: Source) -> DataFrame:
    """Map each admission number to a visitor id, with that visitor's number and entry counts.

    When a number is renewed, an entry is resent under the new one. Each connected component of
    numbers linked by such entries is one visitor, identified by its smallest number. Only entries
    with multiple numbers are added to the graph.
    """
    pairs = open_arrivals(spark, source).admissions().select("cicid", "admnum")
    min_max_exprs = F.min("admnum").alias("lowest"), F.max("admnum").alias("highest")
    entries = materialize(pairs.groupBy("cicid").agg(*min_max_exprs), "entries")
    renewed = entries.filter("lowest < highest")
    edges = pairs.join(renewed, "cicid").filter("admnum > lowest")
    components = connected_components(edges, "lowest", "admnum").withColumnRenamed(
        "node", "admnum"
    )

    # Attribute each entry to its lowest number to avoid double counting when summing per visitor.
    entry_counts = entries.groupBy(F.col("lowest").alias("admnum")).agg(
        F.count("*").alias("entries")
    )
    admission_numbers = entry_counts.join(components, "admnum", "full_outer").fillna(
        0, "entries"
    )
    admission_numbers = materialize(admission_numbers, "numbers")
    linked = admission_numbers.filter("component IS NOT NULL")
    visitors = linked.groupBy("component").agg(
        F.min("admnum").alias("visitor_id"),
        F.count("*").alias("number_count"),
        F.sum("entries").alias("entry_count"),
    )
    unlinked = admission_numbers.filter("component IS NULL").selectExpr(
        "admnum", "admnum AS visitor_id", "1L AS number_count", "entries AS entry_count"
    )
    return unlinked.union(
        linked.join(isolate_for_skew_join(visitors), "component").select(
            *unlinked.columns
        )
    )
