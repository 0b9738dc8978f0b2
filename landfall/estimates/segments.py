"""K-means segmentation of source markets by travel behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import AIR_MODE, BUSINESS, COUNTRIES, LEISURE, STUDY
from landfall.marts.measures import arrival_count
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.sources.dataset import Source, open_arrivals

_SHARE_CONDITIONS = {
    "business_share": f"i94visa = {BUSINESS}",
    "leisure_share": f"i94visa = {LEISURE}",
    "study_share": f"i94visa = {STUDY}",
    "air_share": f"i94mode = {AIR_MODE}",
}


def market_segments(
    spark: SparkSession, source: Source, num_segments: int = 5, num_restarts: int = 8
) -> DataFrame:
    """Return each known country's travel purpose and mode shares, and its k-means ``segment``.

    K-means converges to local optima, so several seeds are fitted concurrently and the model with
    the lowest training cost is used.
    """
    records = open_arrivals(spark, source).keyed(COUNTRIES)
    by_country = records.filter(F.col(COUNTRIES.key) != COUNTRIES.default).groupBy(
        COUNTRIES.key
    )
    shares = (
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in _SHARE_CONDITIONS.items()
    )
    features_df = by_country.agg(arrival_count(), *shares).sortWithinPartitions(
        COUNTRIES.key
    )
    features_df = materialize(features_df, "countries")
    features_df = features_df.withColumn(
        "features", array_to_vector(F.array(*_SHARE_CONDITIONS))
    )
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0)).drop("features")

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=num_segments, seed=seed, maxIter=200, tol=1e-6, predictionCol="segment"
        )
        return k_means.fit(features_df)

    models = run_concurrently(
        spark, (partial(fit, seed) for seed in range(num_restarts))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
