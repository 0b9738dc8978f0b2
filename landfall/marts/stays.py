"""Length of stay, daily visitor counts and overstay rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.arrivals import (
    COUNTRIES,
    MAX_DEPARTURE_DAY,
    MODES,
    STATES,
    VISA_CATEGORIES,
    VISA_TYPES,
)
from landfall.functions.days import (
    date_to_day,
    day_to_date,
    get_year_day_range,
    parse_mmddyyyy,
    valid_day_or_null,
)
from landfall.operators.series import fill_gaps
from landfall.sources.dataset import Source, open_arrivals


def stay_length_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise nights per stay by visa type and arrival mode, with the exact median and p90.

    Percentiles are computed from a histogram of nights to avoid sorting or collecting the stays.
    """
    arrivals = open_arrivals(spark, source)
    group_keys = [VISA_TYPES.key, MODES.key]
    histogram = (
        arrivals.stays(arrivals.keyed(VISA_TYPES, MODES))
        .groupBy(*group_keys, "nights")
        .count()
    )
    group_window = Window.partitionBy(*group_keys)
    return (
        histogram.withColumn(
            "so_far", F.sum("count").over(group_window.orderBy("nights"))
        )
        .withColumn("stays", F.sum("count").over(group_window))
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(count) AS stay_count"),
            F.expr("sum(count * nights) AS total_nights"),
            F.expr("sum(count * nights) / sum(count) AS mean_nights"),
            F.expr(
                "min(if(so_far * 100 >= stays * 50, nights, NULL)) AS median_nights"
            ),
            F.expr("min(if(so_far * 100 >= stays * 90, nights, NULL)) AS p90_nights"),
        )
    )


def visitors_present_daily(
    spark: SparkSession, source: Source, year: int = 2016
) -> DataFrame:
    """Count visitors present, and those with no departure, per destination state and night.

    Each stay emits +1 on arrival and -1 on departure, so a running sum over ``year`` gives the
    counts without exploding stays into one row per night.
    """
    arrivals = open_arrivals(spark, source)
    first_day, last_day = get_year_day_range(year)
    records = arrivals.dimensions.with_keys(
        arrivals.current_records().filter(arrivals.has_arrival_day), STATES
    )
    events_expr = """stack(2,
        arrdate, if(departure <= arrdate, 0, 1), if(departure IS NULL, 1, 0),
        coalesce(departure, arrdate), if(departure > arrdate, -1, 0), 0) AS (day, present, open)"""
    deltas = (
        records.withColumn("departure", valid_day_or_null("depdate", MAX_DEPARTURE_DAY))
        .selectExpr(STATES.key, events_expr)
        .groupBy(
            STATES.key,
            F.expr(f"least(greatest(day, {first_day}), {last_day}) AS night"),
        )
        .agg(
            *(
                F.expr(f"sum(if(day > {last_day}, 0, {col})) AS {col}")
                for col in ("present", "open")
            )
        )
    )
    state_window = Window.partitionBy(STATES.key).orderBy("night")
    return fill_gaps(deltas, [STATES.key], "night", first_day, last_day).select(
        STATES.key,
        day_to_date("night").alias("night_date"),
        F.sum("present").over(state_window).alias("present_count"),
        F.sum("open").over(state_window).alias("open_count"),
    )


def visitor_nights_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count visitor nights and contributing stays per country of residence and calendar month.

    Stays are pre-aggregated by country and dates before being exploded into months.
    """
    arrivals = open_arrivals(spark, source)
    stays = arrivals.dimensions.with_keys(
        arrivals.stays(arrivals.current_records()), COUNTRIES
    )
    counts = (
        stays.filter("nights > 0").groupBy(COUNTRIES.key, "arrdate", "depdate").count()
    )
    months = "explode(sequence(trunc(arrival, 'month'), date_sub(departure, 1), INTERVAL 1 MONTH))"
    next_month = "add_months(month_start, 1)"
    nights = f"datediff(least(departure, {next_month}), greatest(arrival, month_start))"
    return (
        counts.withColumns(
            {"arrival": day_to_date("arrdate"), "departure": day_to_date("depdate")}
        )
        .withColumn("month_start", F.expr(months))
        .groupBy(COUNTRIES.key, "month_start")
        .agg(
            F.expr(f"sum(count * {nights}) AS visitor_nights"),
            F.sum("count").alias("stay_count"),
        )
    )


def overstay_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the overstay rate per visa type among visitors due to leave before the run date.

    An overstay is a late departure, or no valid departure as of the run date.
    """
    arrivals = open_arrivals(spark, source)
    records = arrivals.dimensions.with_keys(
        arrivals.current_records(), VISA_TYPES
    ).withColumns(
        {
            "due": date_to_day(parse_mmddyyyy("dtaddto")),
            "gone": valid_day_or_null("depdate", arrivals.run_day),
        }
    )
    # Conditional counts parse each date once; a filter would be pushed down and parse it again.
    was_due = f"due >= 0 AND due < {arrivals.run_day}"
    return (
        records.groupBy(VISA_TYPES.key)
        .agg(
            F.expr(f"count_if({was_due}) AS expected"),
            F.expr(f"count_if({was_due} AND gone > due) AS left_late"),
            F.expr(f"count_if({was_due} AND gone IS NULL) AS no_departure"),
        )
        .filter("expected > 0")
        .withColumn("overstay_rate", F.expr("(left_late + no_departure) / expected"))
    )


def departure_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the share of visitors still present after each number of nights, per visa category.

    Uses the Kaplan-Meier estimator. Stays still open on the run date are right-censored: they
    count as at risk for the nights observed, but not as departures.
    """
    arrivals = open_arrivals(spark, source)
    category_key = VISA_CATEGORIES.key
    records = arrivals.current_records().filter(arrivals.has_arrival_day)
    has_departed = f"depdate >= arrdate AND depdate <= {arrivals.run_day}"
    histogram = (
        arrivals.dimensions.with_keys(records, VISA_CATEGORIES)
        .groupBy(
            category_key,
            F.expr(
                f"if({has_departed}, depdate, {arrivals.run_day}) - arrdate AS nights"
            ),
        )
        .agg(
            F.count("*").alias("stays"), F.expr(f"count_if({has_departed}) AS departed")
        )
    )
    category_window = Window.partitionBy(category_key)
    survival = F.product(F.expr("1 - departed / at_risk")).over(
        category_window.orderBy("nights")
    )
    return (
        histogram.withColumn(
            "at_risk", F.sum("stays").over(category_window.orderBy(F.desc("nights")))
        )
        .filter("departed > 0")
        .select(
            category_key,
            "nights",
            "at_risk",
            "departed",
            survival.alias("still_present"),
        )
    )
