"""Arrivals by source market, and relationships between markets, ports and destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.arrivals import COUNTRIES, PORTS, STATES
from landfall.marts.measures import admissions, arrival_count
from landfall.marts.source import StarSource, open_star
from landfall.operators.ranking import share_of_group, top_n_per_group
from landfall.operators.series import fill_gaps
from landfall.operators.similarity import nearest_by_cosine
from landfall.runtime.scratch import materialize


def residence_rollup(spark: SparkSession, source: StarSource) -> DataFrame:
    """Roll up yearly arrivals and distinct visitors by country, by world region and in total.

    Distinct counts are recomputed at each ``grain``, as a visitor may report several countries.
    """
    star = open_star(spark, source)
    records = star.dimensions.with_labels(star.keyed(COUNTRIES), COUNTRIES)
    levels = ["i94yr", "region_name", COUNTRIES.key]
    grain = "decode(grouping_id(), 0, 'country', 1, 'region', 'total') AS grain"
    return (
        records.groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(F.expr(grain), arrival_count(), admissions())
        .select(
            "i94yr",
            "grain",
            "region_name",
            COUNTRIES.key,
            "arrival_count",
            "admissions",
        )
    )


def monthly_region_series(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return monthly arrivals per world region, with year-to-date total and month-over-month change.

    Each region and year is gap-filled to twelve months. January is compared with the previous
    December. The change is null if the previous month had no arrivals.
    """
    star = open_star(spark, source)
    records = star.keyed(COUNTRIES).filter(
        "i94yr IS NOT NULL AND i94mon BETWEEN 1 AND 12"
    )
    group_keys = ["region_name", "i94yr"]
    grouped = star.dimensions.with_labels(records, COUNTRIES).groupBy(
        *group_keys, "i94mon"
    )
    monthly_counts = fill_gaps(
        grouped.agg(arrival_count()), group_keys, "i94mon", 1, 12
    )

    region_window = Window.partitionBy("region_name").orderBy(
        F.expr("bigint(i94yr) * 12 + i94mon")
    )
    previous_count = F.sum("arrival_count").over(region_window.rangeBetween(-1, -1))
    ytd_window = Window.partitionBy(*group_keys).orderBy("i94mon")
    return monthly_counts.withColumns(
        {
            "year_to_date": F.sum("arrival_count").over(ytd_window),
            "month_change": F.try_divide(
                F.col("arrival_count") - previous_count, previous_count
            ),
        }
    )


def country_month_pivot(spark: SparkSession, source: StarSource) -> DataFrame:
    """Pivot arrivals per year and country by month, with a column for null or invalid months."""
    star = open_star(spark, source)
    count_exprs = {
        **{f"m{month:02}": f"count_if(i94mon = {month})" for month in range(1, 13)},
        "month_unknown": "count_if(i94mon IS NULL OR i94mon < 1 OR i94mon > 12)",
        "total": "count(*)",
    }
    grouped = star.keyed(COUNTRIES).groupBy("i94yr", COUNTRIES.key)
    pivoted = grouped.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    )
    labelled = star.dimensions.with_labels(pivoted, COUNTRIES)
    return labelled.select("i94yr", COUNTRIES.key, "country_name", *count_exprs)


def top_markets_by_state(
    spark: SparkSession, source: StarSource, markets: int = 5
) -> DataFrame:
    """Return each state's top countries of residence. Unknown residence counts only in the total."""
    records = open_star(spark, source).keyed(STATES, COUNTRIES)
    counts = records.groupBy(STATES.key, COUNTRIES.key).agg(arrival_count())
    shares = counts.withColumn("share", share_of_group("arrival_count", STATES.key))
    known_markets = shares.filter(F.col(COUNTRIES.key) != COUNTRIES.default)
    order_by = [F.desc("arrival_count"), COUNTRIES.key]
    top_markets = top_n_per_group(
        known_markets, [STATES.key], order_by, markets, "market_rank"
    )
    return top_markets.select(
        STATES.key, "market_rank", COUNTRIES.key, "arrival_count", "share"
    )


def port_state_flows(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count arrivals per port and destination state, with shares of the port and state totals.

    ``lift`` is the ratio of observed arrivals to those expected if port and state were independent.
    """
    records = open_star(spark, source).keyed(PORTS, STATES)
    flows = materialize(
        records.groupBy(PORTS.key, STATES.key).agg(arrival_count()), "flows"
    )
    port_share = share_of_group("arrival_count", PORTS.key)
    state_total = F.sum("arrival_count").over(Window.partitionBy(STATES.key))
    return flows.withColumns(
        {
            "port_share": port_share,
            "state_share": F.col("arrival_count") / state_total,
            "lift": port_share
            / (state_total / flows.agg(F.sum("arrival_count")).scalar()),
        }
    )


def port_market_similarity(
    spark: SparkSession, source: StarSource, peers: int = 5
) -> DataFrame:
    """Find each port's nearest neighbours by cosine similarity of arrivals per source country."""
    records = open_star(spark, source).keyed(PORTS, COUNTRIES)
    is_known = (F.col(PORTS.key) != PORTS.default) & (
        F.col(COUNTRIES.key) != COUNTRIES.default
    )
    profiles = records.filter(is_known).groupBy(PORTS.key, COUNTRIES.key).count()
    profiles = materialize(profiles, "profiles")
    neighbours = nearest_by_cosine(profiles, PORTS.key, COUNTRIES.key, "count", peers)
    return neighbours.withColumnRenamed("peer", "peer_port_id")
