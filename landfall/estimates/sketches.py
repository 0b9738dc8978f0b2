"""Approximate distinct counts and quantiles from mergeable sketches, and frequent routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import COUNTRIES, PORTS
from landfall.functions.days import EPOCH, month_start
from landfall.runtime import filesystem
from landfall.runtime.scratch import materialize, new_scratch_path
from landfall.sources.dataset import Source, open_arrivals
from landfall.warehouse.table import Table

# 2^13 registers: a standard error of about 1.2% in 8 kB.
HLL_BITS = 13

# 64 disjoint shards of 2^12 hashes each: a standard error of about 0.2% of the union size.
THETA_SHARDS = 64
THETA_BITS = 12

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def open_port_month_sketches(spark: SparkSession, base_dir: str) -> Table:
    """Open the table of HyperLogLog sketches of admission numbers, one per port and month."""
    schema = {"i94yr": "int", "i94mon": "int", "port_id": "string", "sketch": "binary"}
    return Table(
        spark, filesystem.join(base_dir, "admission_sketches"), schema, "parquet"
    )


def approx_admissions_by_port(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct visitors per port and month; a null month or port marks a rollup row.

    Distinct counts are not additive, but sketches can be merged. One sketch is saved per port and
    month, so the annual and national rollups do not rescan the records.
    """
    dataset = open_arrivals(spark, source)
    admissions = dataset.admissions().filter(
        "i94yr IS NOT NULL AND i94mon BETWEEN 1 AND 12"
    )
    year, month, port = "i94yr", "i94mon", PORTS.key
    by_port_month = dataset.dimensions.with_keys(admissions, PORTS).groupBy(
        year, month, port
    )
    table = open_port_month_sketches(
        spark, output_dir or new_scratch_path(spark, "sketches")
    )
    table.create(
        by_port_month.agg(F.hll_sketch_agg("admnum", HLL_BITS).alias("sketch"))
    )

    grouping_sets = [[year, month, port], [year, month], [year, port], [year]]
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("admissions")
    return table.read().groupingSets(grouping_sets, year, month, port).agg(estimate)


def approx_returning_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the visitor union and intersection sizes for each pair of reporting months.

    Visitors are sharded by hash, with one theta sketch per month and shard. The shards are
    disjoint, so their estimates are additive and no task has to merge a whole month. The self-join
    runs on sketches rather than visitors, so work after the scan is proportional to output size.
    """
    admissions = (
        open_arrivals(spark, source).admissions().filter(F.col("i94yr") >= EPOCH.year)
    )
    shard = F.pmod(F.xxhash64("admnum"), F.lit(THETA_SHARDS)).alias("shard")
    sketches = (
        admissions.groupBy(month_start("i94yr", "i94mon").alias("month"), shard)
        .agg(F.theta_sketch_agg("admnum", THETA_BITS).alias("sketch"))
        .filter("month IS NOT NULL")
    )
    sketches = materialize(sketches, "month-sketches")
    all_shards = F.expr(f"explode(sequence(0L, {THETA_SHARDS - 1}))")
    grid = sketches.select("month").distinct().withColumn("shard", all_shards)
    grid = grid.join(sketches, ["month", "shard"], "left")

    left = grid.toDF("first_month", "shard", "a")
    right = grid.toDF("second_month", "shard", "b")
    month_pairs = left.join(right, "shard").filter("first_month < second_month")
    sketch_exprs = {
        "in_either": "coalesce(theta_union(a, b), a, b)",
        "in_both": "theta_intersection(a, b)",
    }
    agg_exprs = (
        F.expr(
            f"bigint(round(coalesce(sum(theta_sketch_estimate({sketch})), 0))) AS {name}"
        )
        for name, sketch in sketch_exprs.items()
    )
    return month_pairs.groupBy("first_month", "second_month").agg(*agg_exprs)


def approx_stay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stay count and approximate p50, p90 and p99 nights per country of residence."""
    dataset = open_arrivals(spark, source)
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "nights", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        dataset.stays(dataset.keyed(COUNTRIES))
        .groupBy(COUNTRIES.key)
        .agg(F.count("*").alias("stay_count"), quantiles.alias("nights"))
        .selectExpr(
            COUNTRIES.key,
            "stay_count",
            *(f"nights[{index}] AS p{p}_nights" for index, p in enumerate(percentiles)),
        )
    )


def approx_frequent_routes(
    spark: SparkSession, source: Source, one_in_n: int = 500
) -> DataFrame:
    """Return the raw routes (country, port, state) with at least ``1 / one_in_n`` of the records.

    The counts are exact. A frequent-items sketch would save nothing here: after deduplication,
    partial aggregation already reduces each task's output to its distinct routes.
    """
    route_cols = ["i94res", "i94port", "i94addr"]
    records = open_arrivals(spark, source).records().dropna(subset=route_cols)
    route_counts = records.groupBy(*route_cols).agg(
        F.count("*").alias("arrival_estimate")
    )
    route_counts = materialize(route_counts, "routes")
    total = route_counts.agg(F.sum("arrival_estimate")).scalar()
    return route_counts.filter(F.col("arrival_estimate") * one_in_n >= total)
