"""Length-of-stay prediction from features known at arrival."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.estimates.evaluation import HOLDOUT_START, save_and_score
from landfall.functions.days import to_day_number
from landfall.marts.measures import age_band
from landfall.model import SOURCE_FILE_COLUMN
from landfall.runtime.scratch import materialize
from landfall.sources.dataset import Source, open_arrivals

# Model stages as (grouping columns, shrinkage). Shrinkage is the number of stays at which a group's
# mean residual gets a weight of 0.5. The first stage has no shrinkage and serves as the baseline.
STAGES = (
    (("visatype",), 0),
    (("visatype", "i94mode"), 10),
    (("i94res",), 50),
    (("age_band",), 50),
)


def _add_effects(df: DataFrame, effects: DataFrame) -> DataFrame:
    """Add each row's group effect to ``fitted``. Null and unseen codes contribute zero."""
    df = df.join(effects, effects.columns[:-1], "left")
    return df.withColumn("fitted", F.expr("fitted + coalesce(effect, 0)")).drop(
        "effect"
    )


def stay_length_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Return actual and predicted nights for stays that began on or after ``holdout_start``.

    The model is additive in ln(1 + nights) and fitted stagewise on the earlier stays, each stage
    learning the mean residual of its groups. This needs only counts and sums per feature
    combination, so stays are aggregated once. RMSE is reported against a visa-type mean baseline.
    """
    dataset = open_arrivals(spark, source)
    feature_cols = list(
        dict.fromkeys(name for group_cols, _ in STAGES for name in group_cols)
    )
    stays = dataset.stays(dataset.records()).withColumn("age_band", age_band())
    is_train = (F.col("arrdate") < to_day_number(holdout_start)).alias("trains")
    stays = materialize(
        stays.select("cicid", SOURCE_FILE_COLUMN, "nights", is_train, *feature_cols),
        "stays",
    )

    agg_exprs = F.count("*").alias("n"), F.sum(F.log1p("nights")).alias("total")
    train_stats = materialize(
        stays.filter("trains").groupBy(*feature_cols).agg(*agg_exprs), "cells"
    )
    (global_mean,) = train_stats.selectExpr("sum(total) / sum(n)").first()
    train_stats = train_stats.withColumn("fitted", F.lit(global_mean or 0.0))
    holdout = stays.filter("NOT trains").withColumn("fitted", F.lit(global_mean or 0.0))
    for stage, (group_cols, shrinkage) in enumerate(STAGES):
        effect = F.expr(f"sum(total - n * fitted) / (sum(n) + {shrinkage}) AS effect")
        effects = materialize(train_stats.groupBy(*group_cols).agg(effect), "effects")
        train_stats = _add_effects(train_stats, effects)
        holdout = _add_effects(holdout, effects)
        if stage == 0:
            holdout = holdout.withColumn("baseline", F.col("fitted"))

    predictions = holdout.selectExpr(
        "cicid",
        SOURCE_FILE_COLUMN,
        "nights",
        "expm1(greatest(fitted, 0)) AS predicted_nights",
        "baseline",
    )
    metrics = {
        "held_out": "count(*)",
        "model_rmse": "sqrt(avg(pow(log1p(predicted_nights) - log1p(nights), 2)))",
        "baseline_rmse": "sqrt(avg(pow(baseline - log1p(nights), 2)))",
    }
    return save_and_score(predictions, metrics, "stay_length_model", output_dir).drop(
        "baseline"
    )
