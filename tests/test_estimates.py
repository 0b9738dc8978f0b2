"""Validate sketches against exact counts, weights against brute force, and models on holdouts."""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.arrivals import COLUMNS
from landfall.estimates.destinations import (
    destination_allocation,
    destination_imputation,
)
from landfall.estimates.forecast import port_arrivals_forecast
from landfall.estimates.segments import market_segments
from landfall.estimates.sketches import (
    approx_admissions_by_port,
    approx_returning_visitors,
    approx_stay_quantiles,
)
from landfall.estimates.stay_length import stay_length_model
from landfall.plans.ingest import smoke_extract_sample
from landfall.sources.dataset import open_arrivals
from landfall.sources.deliveries import DeliveryFolder, DeliveryTable
from tests.comparison import assert_same_rows, fetch, collect_sorted

STAYS = """(SELECT *, depdate - arrdate AS nights FROM keyed
            WHERE arrdate BETWEEN 0 AND 21000 AND depdate BETWEEN arrdate AND 36525)"""


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def arrivals_with_overrides(spark, data_dir, **overrides):
    """Return the arrivals dataset with the given columns replaced by SQL expressions."""
    dataset = open_arrivals(spark, data_dir)
    df = dataset.rows().withColumns(
        {name: F.expr(sql_expr) for name, sql_expr in overrides.items()}
    )
    return replace(dataset, deliveries=DeliveryTable(df))


def scores(spark, output_dir):
    return spark.read.json(str(output_dir / "scores")).first()


def test_admission_estimates_are_within_tolerance_at_every_grain(spark, data_dir):
    exact_counts = fetch(
        data_dir,
        """SELECT i94yr, i94mon, port_id, count(DISTINCT admnum) FROM fact
           WHERE admnum > 0 AND i94yr IS NOT NULL AND i94mon BETWEEN 1 AND 12
           GROUP BY i94yr, CUBE (i94mon, port_id)""",
    )
    estimates = {
        row[:3]: row[3] for row in approx_admissions_by_port(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3])
        for row in exact_counts
    )


def test_month_overlaps_are_within_tolerance_and_cover_all_pairs(spark, data_dir):
    months = fetch(
        data_dir,
        """SELECT make_date(i94yr, i94mon, 1), list(admnum) FROM records
           WHERE admnum > 0 AND i94yr BETWEEN 1960 AND 9999 AND i94mon BETWEEN 1 AND 12
           GROUP BY i94yr, i94mon""",
    )
    estimates = {
        row[:2]: row[2:] for row in approx_returning_visitors(spark, data_dir).collect()
    }
    assert len(estimates) == math.comb(len(months), 2)
    for (month_a, ids_a), (month_b, ids_b) in itertools.combinations(sorted(months), 2):
        approx_union, approx_intersection = estimates[month_a, month_b]
        exact_union = len({*ids_a, *ids_b})
        assert abs(approx_union - exact_union) <= 0.01 * exact_union
        assert (
            abs(approx_intersection - len(set(ids_a) & set(ids_b)))
            <= 0.01 * exact_union
        )


def test_month_overlap_is_within_tolerance_above_sketch_capacity(spark, odd_dir):
    visits_df = spark.range(3_000_000).selectExpr(
        "id AS cicid",
        "2016 AS i94yr",
        "1 + id DIV 1500000 AS i94mon",
        "1 + id % 2000000 AS admnum",
    )
    dataset = replace(
        open_arrivals(spark, odd_dir), deliveries=DeliveryTable(visits_df)
    )
    (month_pair,) = approx_returning_visitors(spark, dataset).collect()
    assert month_pair[2:] == pytest.approx((2_000_000, 1_000_000), abs=20_000)


def test_stay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    stays_sql = (
        f"SELECT country_id, list(nights ORDER BY nights) FROM {STAYS} GROUP BY 1"
    )
    stays_by_country = dict(fetch(data_dir, stays_sql))
    estimates = approx_stay_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(stays_by_country)
    for country, count, *quantiles in estimates:
        nights = stays_by_country[country]
        assert count == len(nights) and set(quantiles) <= set(nights)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect.bisect_left(nights, estimate)
                <= (probability + 0.005) * count + 1
            )
            assert (
                bisect.bisect_right(nights, estimate)
                >= (probability - 0.005) * count - 1
            )


def test_allocation_matches_record_level_raking(spark, odd_dir):
    records = fetch(odd_dir, "SELECT i94port, i94res, addr_id FROM keyed")
    respondents = [record for record in records if record[2] != "99"]
    weights = [1.0] * len(respondents)
    for margin in (0, 1) * 20:
        target_totals, weighted_totals = Counter(
            record[margin] for record in records
        ), defaultdict(float)
        for record, weight in zip(respondents, weights):
            weighted_totals[record[margin]] += weight
        weights = [
            w * target_totals[r[margin]] / weighted_totals[r[margin]]
            for r, w in zip(respondents, weights)
        ]
    expected = [
        (
            state,
            count,
            sum(w for record, w in zip(respondents, weights) if record[2] == state),
        )
        for state, count in Counter(record[2] for record in respondents).items()
    ]
    assert_same_rows(destination_allocation(spark, odd_dir).collect(), expected)


def test_extract_is_a_representative_sample_and_loads_as_a_delivery(
    spark, data_dir, tmp_path
):
    sample_df = smoke_extract_sample(spark, data_dir, str(tmp_path))
    sample = collect_sorted(sample_df)
    population = fetch(data_dir, "SELECT * FROM typed_rows")
    assert len(sample) == 1000 and not Counter(sample) - Counter(population)
    sample_counts = Counter(row[-1] for row in sample)
    for name, count in Counter(row[-1] for row in population).items():
        expected = 1000 * count / len(population)
        assert abs(sample_counts[name] - expected) <= 4 * math.sqrt(expected) + 1
    numeric_columns = {
        name: dtype for name, dtype in COLUMNS.items() if dtype != "string"
    }
    saved_df = DeliveryFolder(spark, str(tmp_path), multiline_csv=True).read(
        numeric_columns
    )
    assert collect_sorted(saved_df) == collect_sorted(
        sample_df.select(*numeric_columns)
    )


def test_stay_model_is_no_worse_than_the_visa_type_mean(spark, data_dir, tmp_path):
    holdout_rows = fetch(
        data_dir,
        f"""WITH train AS (SELECT visatype, ln(1 + nights) AS y FROM {STAYS} WHERE arrdate < 20728)
            SELECT cicid, source_file, nights, ln(1 + nights) - coalesce(
                (SELECT avg(y) FROM train t WHERE t.visatype = s.visatype),
                (SELECT avg(y) FROM train))
            FROM {STAYS} s WHERE arrdate >= 20728""",
    )
    predictions = stay_length_model(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows(
        [row[:3] for row in predictions], [row[:3] for row in holdout_rows]
    )
    assert all(0 <= row.predicted_nights < math.inf for row in predictions)
    model_errors = [
        math.log1p(row.predicted_nights) - math.log1p(row.nights) for row in predictions
    ]
    baseline_errors = [row[3] for row in holdout_rows]
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean(np.square(errors)))
        for errors in (model_errors, baseline_errors)
    )
    assert model_rmse <= 1.02 * baseline_rmse
    metrics = scores(spark, tmp_path)
    assert (metrics.model_rmse, metrics.baseline_rmse) == pytest.approx(
        (model_rmse, baseline_rmse)
    )


def test_stay_model_has_no_target_leakage(spark, small_dir):
    holdout_filter = "arrdate >= 20728 AND depdate BETWEEN arrdate AND 30000"
    shifted = arrivals_with_overrides(
        spark, small_dir, depdate=f"if({holdout_filter}, depdate + 9, depdate)"
    )
    before_df, after_df = (
        stay_length_model(spark, source).drop("nights")
        for source in (small_dir, shifted)
    )
    assert_same_rows(after_df.collect(), before_df.collect())


def test_imputation_is_no_worse_than_the_most_frequent_state_per_port(
    spark, data_dir, tmp_path
):
    baseline_rows = fetch(
        data_dir,
        """WITH marked AS (
               SELECT *, coalesce(addr_id <> '99' AND arrdate BETWEEN 0 AND 20727, false) AS trains
               FROM keyed)
           SELECT cicid, source_file, nullif(addr_id, '99'), coalesce(
               (SELECT addr_id FROM marked t WHERE trains AND t.i94port = m.i94port
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
               (SELECT addr_id FROM marked WHERE trains
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))
           FROM marked m WHERE NOT trains""",
    )
    predictions = destination_imputation(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows(
        [row[:3] for row in predictions], [row[:3] for row in baseline_rows]
    )
    assert all(row.predicted_addr_id not in (None, "99") for row in predictions)
    assert all(0 < row.confidence <= 1 for row in predictions)
    model_accuracy, baseline_accuracy = (
        np.mean([row[2] == row[3] for row in rows if row[2] is not None])
        for rows in (predictions, baseline_rows)
    )
    assert model_accuracy >= baseline_accuracy - 0.03
    metrics = scores(spark, tmp_path)
    assert (metrics.model_accuracy, metrics.baseline_accuracy) == pytest.approx(
        (model_accuracy, baseline_accuracy)
    )


def test_imputation_has_no_target_leakage(spark, small_dir):
    masked = arrivals_with_overrides(
        spark, small_dir, i94addr="if(arrdate >= 20728, '?' || i94addr, i94addr)"
    )
    before_df, after_df = (
        destination_imputation(spark, source).drop("known_addr_id")
        for source in (small_dir, masked)
    )
    assert_same_rows(after_df.collect(), before_df.collect())


def test_forecast_is_no_worse_than_the_recent_mean(spark, data_dir):
    baseline_rows = fetch(
        data_dir,
        """SELECT *, avg(arrival_count) FILTER (arr_date BETWEEN '2016-10-04' AND '2016-10-31')
                     OVER port
           FROM port_days WINDOW port AS (PARTITION BY port_id)
           QUALIFY arr_date BETWEEN '2016-11-01' AND '2016-11-28'
               AND sum(arrival_count) FILTER (arr_date < '2016-11-01') OVER port > 0""",
    )
    forecast = port_arrivals_forecast(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in forecast], [row[:3] for row in baseline_rows])
    assert all(0 <= row.forecast_count < math.inf for row in forecast)
    model_sse, baseline_sse = (
        sum((row[2] - row[3]) ** 2 for row in rows)
        for rows in (forecast, baseline_rows)
    )
    assert model_sse <= 1.05 * baseline_sse


def test_forecast_has_no_target_leakage(spark, small_dir):
    masked = arrivals_with_overrides(
        spark, small_dir, arrdate="if(arrdate > 20758, NULL, arrdate)"
    )
    before_df, after_df = (
        port_arrivals_forecast(spark, source).drop("actual_count")
        for source in (small_dir, masked)
    )
    assert_same_rows(after_df.collect(), before_df.collect())


def test_segments_converge_with_inertia_close_to_best_random_restart(spark, data_dir):
    countries = market_segments(spark, data_dir).collect()
    share_exprs = ", ".join(
        f"count(*) FILTER ({predicate}) / count(*)"
        for predicate in ("i94visa = 1", "i94visa = 2", "i94visa = 3", "i94mode = 1")
    )
    expected_sql = f"SELECT country_id, count(*), {share_exprs} FROM keyed WHERE country_id <> '999' GROUP BY 1"
    assert_same_rows([row[:6] for row in countries], fetch(data_dir, expected_sql))

    points = np.array([row[2:6] for row in countries])

    def compute_distances(labels):
        """Return each point's distances to all centroids and to its assigned centroid."""
        unique_labels, cluster_indices = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in unique_labels]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        return distances, distances[np.arange(len(points)), cluster_indices]

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).permutation(points)[:5]
        labels = np.linalg.norm(points[:, None] - initial_centroids, axis=2).argmin(
            axis=1
        )
        for _ in range(30):
            labels = compute_distances(labels)[0].argmin(axis=1)
        return np.square(compute_distances(labels)[1]).sum()

    segments = np.array([row.segment for row in countries])
    distances, assigned_distances = compute_distances(segments)
    assert (
        set(segments) <= set(range(5))
        and (assigned_distances <= distances.min(axis=1) + 1e-4).all()
    )
    assert (
        np.square(assigned_distances).sum()
        <= 1.15 * min(map(compute_kmeans_inertia, range(200))) + 1e-12
    )
