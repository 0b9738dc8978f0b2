from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from landfall.llm import embeddings
from landfall.llm.balls import BallCover
from landfall.llm.embeddings import CosineJoin
from landfall.llm.quantiser import ProductQuantiser, sketch, normalize_rows
from landfall.llm.queries import near_duplicate_vectors
from landfall.runtime.scratch import materialize
from tests.comparison import assert_same_rows, make_df, collect_sorted
from tests.llm.corpus import brute_force_components, with_colliding_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_vectors(rng, vectors, cosines):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_dedup(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = brute_force_components(ids, lambda left, right: adjacency[left, right])
    return [
        (id_, degree, min_id, id_ == min_id)
        for id_, (min_id, degree) in zip(ids, components)
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = normalize_rows(rng.standard_normal((3000, 64)))
    cosines = rng.uniform(0.89, 0.91, 3000)
    vectors = np.vstack([originals, 7 * rotate_vectors(rng, originals, cosines)])
    actual = collect_sorted(
        CosineJoin().groups(make_df(spark, SCHEMA, enumerate(vectors.tolist())))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_degrees = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    degrees = np.array([row[1] for row in actual])
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.95 * true_degrees.sum() > 2000


def test_skewed_group_split_across_tiles_counts_each_link_once(spark):
    rng = np.random.default_rng(1)
    uniform = normalize_rows(rng.standard_normal((300, 30)))
    cluster = rotate_vectors(rng, uniform[[0] * 200], rng.uniform(0.93, 0.999, 200))
    vectors = np.vstack([uniform, cluster, cluster[:20], uniform[[1] * 50]])
    df = with_colliding_columns(make_df(spark, SCHEMA, enumerate(vectors.tolist())))
    groups_df = CosineJoin(recall=1.0, chunk_rows=8, max_sample=200).groups(df)
    assert_same_rows(
        groups_df.collect(), brute_force_dedup(range(len(vectors)), vectors)
    )


def test_large_near_duplicate_cluster_keeps_all_links_at_comparable_cost(
    spark, monkeypatch
):
    tile_row_counts = []
    original_tiles = CosineJoin._tiles

    def tiles_spy(join, index):
        tile_row_counts.append(original_tiles(join, index).count())
        return original_tiles(join, index)

    monkeypatch.setattr(CosineJoin, "_tiles", tiles_spy)
    rng = np.random.default_rng(3)
    uniform = normalize_rows(rng.standard_normal((4500, 48)))
    skewed = np.vstack(
        [rotate_vectors(rng, uniform[[0] * 1500], np.full(1500, 0.99)), uniform[1500:]]
    )
    join = CosineJoin(chunk_rows=128)
    join.groups(make_df(spark, SCHEMA, enumerate(uniform.tolist())))
    groups_df = join.groups(make_df(spark, SCHEMA, enumerate(skewed.tolist())))
    assert collect_sorted(groups_df.filter("n_links > 0")) == [
        (id_, 1499, 0, id_ == 0) for id_ in range(1500)
    ]
    assert tile_row_counts[1] < 1.5 * tile_row_counts[0]


def test_only_vectors_with_a_candidate_are_reranked(spark, monkeypatch):
    materialized = {}

    def materialize_spy(df, purpose):
        materialized[purpose] = materialize(df, purpose)
        return materialized[purpose]

    monkeypatch.setattr(embeddings, "materialize", materialize_spy)
    rng = np.random.default_rng(5)
    uniform = normalize_rows(rng.standard_normal((3000, 64)))
    vectors = np.vstack([uniform, rotate_vectors(rng, uniform[:50], np.full(50, 0.99))])
    groups_df = CosineJoin().groups(make_df(spark, SCHEMA, enumerate(vectors.tolist())))
    assert collect_sorted(groups_df.filter("NOT kept").select("component_id")) == list(
        zip(range(50))
    )
    assert 100 <= materialized["shortlist"].select("node").distinct().count() < 120


@pytest.mark.parametrize("width", [1, 3, 768])
def test_sketch_error_is_small_and_reported_accurately(width):
    vectors = normalize_rows(np.random.default_rng(6).standard_normal((500, width)))
    quantised, errors = sketch(vectors)
    directions = quantised / np.sqrt(
        (quantised.astype(float) ** 2).sum(axis=1, keepdims=True)
    )
    assert errors == pytest.approx(
        np.linalg.norm(directions - vectors, axis=1), abs=1e-6
    )
    assert quantised.nbytes == vectors.size and errors.max() < 0.02


@pytest.mark.parametrize("cosine", [0.5, 0.9, 0.99])
def test_vectors_in_same_ball_meet_similarity_threshold(cosine):
    rng = np.random.default_rng(4)
    vectors = normalize_rows(rng.standard_normal((2000, 2))).astype(np.float64)
    ball_ids = BallCover.fit(vectors, cosine).holding(3 * vectors)
    same_ball = (ball_ids[:, None] == ball_ids) & (ball_ids >= 0)
    assert (ball_ids >= 0).mean() > 0.5 and (vectors @ vectors.T)[
        same_ball
    ].min() >= cosine


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (5, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
    ]
    rows += [(None, [1.0, 1.1]), (4, [-1.0, -1.0])]
    rows += [(6, [1.0, 1.0, 0.0]), (7, [2.0]), (7, [2.0]), (8, [3.0])]
    expected = [(id_, 0, id_, True) for id_ in [4, 6, *range(100, 112)]]
    expected += [(5, 2, 3, False), (3, 2, 3, True), (None, 2, 3, False)]
    expected += [(7, 2, 7, True), (7, 2, 7, True), (8, 2, 7, False)]
    assert_same_rows(
        CosineJoin().groups(make_df(spark, SCHEMA, rows)).collect(), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted(CosineJoin().groups(make_df(spark, SCHEMA, []))) == []


def test_approximate_distances_are_within_quantisation_error():
    vectors = normalize_rows(np.random.default_rng(2).standard_normal((2000, 22)))
    quantiser = ProductQuantiser.fit(vectors, lists=10, cosine=0.9, recall=0.98, seed=0)
    probed_lists, codes, errors = quantiser.encode(vectors)
    in_first_list = probed_lists[:, 0] == 0
    queries = vectors[:100]
    approximate = np.sqrt(quantiser.squared_distances(queries, 0, codes[in_first_list]))
    exact = np.linalg.norm(vectors[in_first_list, None] - queries, axis=2)
    assert (abs(approximate - exact) <= errors[in_first_list, None] + 1e-4).all()
    assert errors.mean() == pytest.approx(0.25, abs=0.1) and quantiser.probes < 10


def test_query_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_dedup(table["vec_id"], np.array(table["embedding"]))
    assert_same_rows(near_duplicate_vectors(spark, small_dir).collect(), expected)
