"""Data quality reports for code list maintainers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import DIMENSIONS, PORTS, STATES, VISA_TYPES
from landfall.functions.text import normalize_code
from landfall.operators.frames import union_all
from landfall.operators.precedence import is_placeholder
from landfall.operators.profile import value_counts
from landfall.operators.similarity import match_within_one_edit
from landfall.runtime.scratch import materialize
from landfall.sources.code_lists import PLACEHOLDER_MARKERS
from landfall.sources.dataset import Source, open_arrivals, open_code_lists


def dimension_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each dimension key is populated and unique. Ports are checked after merging."""
    return open_code_lists(spark, source).audit(*DIMENSIONS)


def ports_merge_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each port's label count by source and which source took precedence.

    'unresolved' marks placeholders that the airport catalogue could not replace.
    """
    code_lists = open_code_lists(spark, source)
    listed_ports = code_lists.listed_ports().select(
        *PORTS.types, F.lit(True).alias("listed")
    )
    web_ports = code_lists.web_ports().withColumn("listed", F.lit(False))
    is_listed_placeholder = F.col("listed") & is_placeholder(
        "location", PLACEHOLDER_MARKERS
    )
    outcome_expr = """CASE WHEN listed_labels = 0 THEN 'web_only'
                      WHEN placeholders = 0 THEN 'listed'
                      WHEN web_labels > 0 THEN 'replaced'
                      ELSE 'unresolved' END"""
    return (
        listed_ports.unionByName(web_ports)
        .distinct()
        .groupBy(PORTS.key)
        .agg(
            F.expr("count_if(listed) AS listed_labels"),
            F.expr("count_if(NOT listed) AS web_labels"),
            F.count_if(is_listed_placeholder).alias("placeholders"),
        )
        .withColumn("outcome", F.expr(outcome_expr))
    )


def unused_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return dimension members that no conformed record references.

    These may be obsolete codes or indicate a missing feed.
    """
    data = open_arrivals(spark, source)
    join_keys = ["key_column", "member_id"]
    rows = data.dimensions.with_keys(
        data.rows().filter("cicid IS NOT NULL"), *DIMENSIONS
    )
    used_members = (
        value_counts(rows, [dim.key for dim in DIMENSIONS])
        .drop("count")
        .toDF(*join_keys)
    )
    all_members = union_all(
        data.dimensions.keys(dim).select(F.lit(dim.key), dim.key).toDF(*join_keys)
        for dim in DIMENSIONS
    )
    # Materialize so that the optimizer does not duplicate the scan in each branch of the union.
    return all_members.join(
        materialize(used_members, "used-keys"), join_keys, "left_anti"
    )


def orphan_code_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a dimension member for each unmatched destination, visa type or port code.

    Codes are normalized and matched to keys within an edit distance of one. Candidates are ranked
    by lowest distance, then highest usage, then lowest key. The suggestion is null if none match.
    """
    data = open_arrivals(spark, source)
    dimensions = (STATES, VISA_TYPES, PORTS)
    join_keys = ["column_name", "value"]
    usage = materialize(
        value_counts(data.records(), [dim.raw for dim in dimensions]), "usage"
    )
    dim_keys = union_all(
        data.dimensions.keys(dim).select(F.lit(dim.raw), dim.key).toDF(*join_keys)
        for dim in dimensions
    )
    dim_keys = materialize(dim_keys.join(usage, join_keys, "left").fillna(0), "keys")
    orphans = usage.dropna().join(dim_keys, join_keys, "left_anti")

    candidates = match_within_one_edit(
        orphans.select(*join_keys, normalize_code("value").alias("tidied")),
        "tidied",
        dim_keys.toDF("column_name", "suggestion", "use"),
        "suggestion",
        ["column_name"],
    )
    best_matches = candidates.groupBy(*join_keys).agg(
        F.expr("min(struct(distance, -use, suggestion)) AS best")
    )
    return orphans.join(best_matches, join_keys, "left").selectExpr(
        "column_name",
        "value AS raw_value",
        "count AS records",
        "best.suggestion",
        "best.distance",
    )
