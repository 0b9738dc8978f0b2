"""Save model predictions along with their holdout evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from landfall.runtime import filesystem
from landfall.runtime.scratch import new_scratch_path
from landfall.warehouse.table import Table

log = logging.getLogger(__name__)

# Models are trained on the first three quarters of the reporting year and evaluated on the rest.
HOLDOUT_START = date(2016, 10, 1)


def save_and_score(
    predictions: DataFrame,
    metric_exprs: Mapping[str, str],
    model_name: str,
    output_dir: str | None,
) -> DataFrame:
    """Write ``predictions`` and their evaluation metrics, and return the saved predictions.

    ``metric_exprs`` maps each metric name to a SQL aggregate expression.
    """
    spark = predictions.sparkSession
    base_dir = output_dir or new_scratch_path(spark, "model")
    path = filesystem.join(base_dir, "predictions")
    predictions_table = Table(spark, path, dict(predictions.dtypes), "parquet")
    predictions_table.create(predictions)
    metrics = predictions_table.read().selectExpr(
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
    )
    metrics_table = Table(
        spark, filesystem.join(base_dir, "scores"), dict(metrics.dtypes)
    )
    metrics_table.create(metrics)
    log.info("%s: %s", model_name, metrics_table.read().first().asDict())
    return predictions_table.read()
