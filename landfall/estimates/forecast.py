"""Forecast daily arrivals per port."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.arrivals import PORTS
from landfall.functions.days import to_day_number
from landfall.marts.ports import daily_port_counts
from landfall.runtime.scratch import materialize
from landfall.sources.dataset import Source, open_arrivals

LEVEL_DAYS = 28

# Prior weights for weekday factors: port factors shrink towards the national factor, which shrinks
# towards 1. Each is the arrival count on one weekday at which data and prior have equal weight.
PORT_PRIOR = 2000
NATIONAL_PRIOR = 100


def port_arrivals_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2016, 1, 1),
    last_day: date = date(2016, 10, 31),
    horizon: int = 28,
) -> DataFrame:
    """Return forecast and actual arrivals per port for ``horizon`` days after the training period.

    The forecast is the port's mean over the last four training weeks times a weekday factor.
    The factor is shrunk towards the national one, most strongly for low-volume ports.
    """
    train_end_day = to_day_number(last_day)
    daily_counts = daily_port_counts(
        open_arrivals(spark, source), to_day_number(first_day), train_end_day + horizon
    )
    port_window = Window.partitionBy(PORTS.key)
    in_training_period = F.col("arrdate") <= train_end_day
    observed = F.when(in_training_period, F.col("arrival_count"))
    daily_counts = daily_counts.withColumns(
        {
            "weekday": F.weekday("arr_date"),
            "observed": observed,
            "flat": F.when(in_training_period, F.avg(observed).over(port_window)),
            "level": F.avg(
                F.when(F.col("arrdate") > train_end_day - LEVEL_DAYS, observed)
            ).over(port_window),
            "trained": F.sum(observed).over(port_window) > 0,
        }
    )
    daily_counts = materialize(daily_counts.filter("trained"), "port-days")

    national_factor_expr = f"(sum(observed) + {NATIONAL_PRIOR}) / (sum(flat) + {NATIONAL_PRIOR}) AS national"
    national_factors = F.broadcast(
        daily_counts.groupBy("weekday").agg(F.expr(national_factor_expr))
    )
    over_clause = "OVER (PARTITION BY port_id, weekday)"
    port_factor_expr = f"(sum(observed) {over_clause} + {PORT_PRIOR} * national) / (sum(flat) {over_clause} + {PORT_PRIOR})"
    forecast = F.expr(f"level * coalesce({port_factor_expr}, 1)")
    return (
        daily_counts.join(national_factors, "weekday")
        .withColumn("forecast_count", forecast)
        .filter(~in_training_period)
        .selectExpr(
            PORTS.key, "arr_date", "arrival_count AS actual_count", "forecast_count"
        )
    )
