"""Estimate destinations for arrivals with a missing or invalid destination state."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import STATES
from landfall.estimates.evaluation import HOLDOUT_START, save_and_score
from landfall.functions.days import to_day_number
from landfall.functions.text import normalize_code
from landfall.model import SOURCE_FILE_COLUMN
from landfall.operators.joins import null_safe_join
from landfall.operators.raking import rake
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.sources.dataset import Arrivals, Source, open_arrivals

# Prior weight, in records, for smoothing each (port, country) distribution towards the port's.
# The port is a strong predictor, so a country needs enough records to override it.
COUNTRY_PRIOR = 50

# Feature columns per context. ``port`` is the normalized code; the baseline uses the raw one.
_CONTEXT_COLUMNS = {
    "overall": [],
    "for_port": ["port"],
    "for_country": ["port", "i94res"],
    "commonest": ["i94port"],
}


def _with_known_destination(data: Arrivals) -> DataFrame:
    """Return the records with ``known_addr_id``: the destination if a valid state, else null."""
    known_state = F.nullif(F.col(STATES.key), F.lit(STATES.default))
    return data.keyed(STATES).withColumn("known_addr_id", known_state)


def destination_allocation(
    spark: SparkSession, source: Source, passes: int = 20
) -> DataFrame:
    """Estimate arrivals per state, allocating records with unknown destinations across states.

    Records with a known destination are weighted by raking (iterative proportional fitting) to
    match the marginal totals for each port and each country of residence.
    """
    margins = ["i94port", "i94res"]
    records = _with_known_destination(open_arrivals(spark, source))
    counts = materialize(records.groupBy(*margins, "known_addr_id").count(), "answers")
    cells = counts.groupBy(*margins).agg(
        F.expr("sum(count) AS records"),
        F.expr("sum(if(known_addr_id IS NULL, 0, count)) AS answers"),
    )
    raked = rake(
        cells.withColumn("weight", F.col("answers")),
        margins,
        "records",
        "weight",
        passes,
    )
    return (
        null_safe_join(counts.filter("known_addr_id IS NOT NULL"), raked, margins)
        .groupBy(F.col("known_addr_id").alias(STATES.key))
        .agg(
            F.expr("sum(count) AS answered"),
            F.expr("sum(count * weight / answers) AS estimated_arrivals"),
        )
    )


def _get_most_likely_state(states: DataFrame, score: str, name: str) -> DataFrame:
    """Return a struct per context: the top ``state``, its ``score`` and record count ``seen``."""
    best_expr = f"min(struct(-{score} AS loss, state))"
    prediction = F.expr(
        f"struct({best_expr}.state AS state, -{best_expr}.loss AS score, sum(n) AS seen)"
    )
    return materialize(
        states.groupBy(*_CONTEXT_COLUMNS[name]).agg(prediction.alias(name)), name
    )


def _fit_destination_model(train_df: DataFrame) -> dict[str, DataFrame]:
    """Build a lookup table of the most likely state for each context in ``_CONTEXT_COLUMNS``."""
    counts = train_df.groupBy(
        "i94port", "port", "i94res", F.col("known_addr_id").alias("state")
    )
    counts = materialize(counts.agg(F.count("*").alias("n")), "destinations")

    def count_states_by(context: str) -> DataFrame:
        return counts.groupBy(*_CONTEXT_COLUMNS[context], "state").agg(
            F.sum("n").alias("n")
        )

    # Each window partition has at most one row per listed state. Adding 1 to the denominator
    # prevents a port with a single record from getting a probability of 1.
    port_prob_expr = "n / (sum(n) OVER (PARTITION BY port) + 1)"
    country_total_expr = "sum(n) OVER (PARTITION BY port, i94res)"
    by_port = count_states_by("for_port").withColumn("p_port", F.expr(port_prob_expr))
    # Add the port's most frequent state as a candidate for each country, even with a zero count.
    top_state = F.expr("min_by(state, struct(-n, state)) AS state")
    port_top_states = by_port.groupBy("port").agg(top_state, F.lit(0).alias("n"))
    port_top_states = (
        counts.select("port", "i94res").distinct().join(port_top_states, "port")
    )
    by_country = (
        count_states_by("for_country")
        .unionByName(port_top_states)
        .withColumn("seen", F.expr(country_total_expr))
    )
    by_country = by_country.join(by_port.drop("n"), ["port", "state"])
    score_specs = {
        "overall": (count_states_by("overall"), "n"),
        "for_port": (by_port, "p_port"),
        "for_country": (
            by_country,
            f"(n + {COUNTRY_PRIOR} * p_port) / (seen + {COUNTRY_PRIOR})",
        ),
        "commonest": (count_states_by("commonest"), "n"),
    }
    jobs = (
        partial(_get_most_likely_state, *spec, context)
        for context, spec in score_specs.items()
    )
    return dict(zip(score_specs, run_concurrently(train_df.sparkSession, jobs)))


def _predict(records: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    for context, lookup_df in model.items():
        if _CONTEXT_COLUMNS[context]:
            records = records.join(lookup_df, _CONTEXT_COLUMNS[context], "left")
        else:
            records = records.withColumn(context, lookup_df.scalar())
    # The port's top state can be the most likely even if it was never observed for the country.
    backoff_score = (
        f"for_port.score / (1 + coalesce(for_country.seen, 0) / {COUNTRY_PRIOR})"
    )
    state_expr = (
        f"if(for_country.score >= {backoff_score}, for_country.state, for_port.state)"
    )
    score_expr = f"coalesce(greatest(for_country.score, {backoff_score}), overall.score / overall.seen, 0)"
    return records.selectExpr(
        "cicid",
        SOURCE_FILE_COLUMN,
        "known_addr_id",
        f"coalesce({state_expr}, overall.state) AS predicted_addr_id",
        f"least({score_expr}, 1) AS confidence",
        "coalesce(commonest.state, overall.state) AS baseline",
    )


def destination_imputation(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict the most likely destination and its probability for each non-training record.

    Trains on records with a known destination that arrived before ``holdout_start``. State
    distributions are estimated per (port, country), per port and nationally, backing off to the
    coarser level where data is sparse. Accuracy on the held-out labelled records is reported
    alongside a baseline that predicts the port's most frequent state.
    """
    in_training_period = f"arrdate >= 0 AND arrdate < {to_day_number(holdout_start)}"
    records = _with_known_destination(open_arrivals(spark, source)).select(
        "cicid",
        SOURCE_FILE_COLUMN,
        "known_addr_id",
        "i94res",
        "i94port",
        normalize_code("i94port").alias("port"),
        F.expr(
            f"coalesce(known_addr_id IS NOT NULL AND {in_training_period}, false) AS trains"
        ),
    )
    records = materialize(records, "answers")
    predictions = _predict(
        records.filter("NOT trains"), _fit_destination_model(records.filter("trains"))
    )
    metric_exprs = {
        "held_out": "count(known_addr_id)",
        "model_accuracy": "avg(int(predicted_addr_id = known_addr_id))",
        "baseline_accuracy": "avg(int(baseline = known_addr_id))",
    }
    saved_predictions = save_and_score(
        predictions, metric_exprs, "destination_imputation", output_dir
    )
    return saved_predictions.drop("baseline")
