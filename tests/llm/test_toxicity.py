from __future__ import annotations

import random

import numpy as np
import pytest

from landfall.llm.queries import document_toxicity
from landfall.llm.sampling import in_fold
from landfall.llm.sparse import SparseRows
from landfall.llm.tables import read_documents, read_labels
from landfall.llm.toxicity import (
    CumulativeLink,
    SeverityModel,
    grade_by_markers,
    sample_labelled_examples,
)
from tests.comparison import make_df, collect_sorted
from tests.conftest import data_folder
from tests.llm.corpus import documents, random_text, with_colliding_columns

# Synthetic insults, indexed by severity grade.
INSULTS = ["", "grumph", "Snarfblat!", "ZORKÖ,"]


def predict_toxicity(spark, model, texts):
    return [row[0] for row in documents(spark, texts).select(model.predict()).collect()]


def make_labelled_examples(spark, rows):
    ids, texts, grades = zip(*rows) if rows else ((), (), ())
    labels = make_df(spark, "doc_id bigint, harm int", zip(ids, grades))
    docs = with_colliding_columns(documents(spark, texts, ids))
    return sample_labelled_examples(docs, with_colliding_columns(labels), grade="harm")


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, 0.7, 0.0]
    thresholds = [1.0, 2.5, 4.5]
    counts = rng.integers(0, 6, (8000, 3))
    latent = np.log1p(counts) @ weights + rng.logistic(size=8000)
    rows = SparseRows(np.tile(np.arange(3), 8000), counts.ravel(), np.full(8000, 3))
    fitted_params = CumulativeLink().fit(
        rows, np.searchsorted(thresholds, latent), np.ones(8000), 3
    )
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.2)


def test_severity_increases_with_grade_regardless_of_insult_position(spark):
    rng = random.Random(0)
    rows = [
        (id_, f"{random_text(rng, 20)} {INSULTS[id_ % 4]}", id_ % 4)
        for id_ in range(240)
    ]
    rows += [
        rows[0],
        (None, "grumph", 1),
        (300, None, 3),
        (301, "", 0),
        (302, "grumph", None),
    ]
    model = SeverityModel.fit(make_labelled_examples(spark, rows))
    padding = random_text(rng, 200_000)
    predictions = predict_toxicity(
        spark, model, [None, "", *(f"{padding} {insult}" for insult in INSULTS)]
    )
    assert [row.grade for row in predictions] == [0, 0, 0, 1, 2, 3]
    assert [row.severity for row in predictions] == pytest.approx(
        [0, 0, 0, 1, 2, 3], abs=0.2
    )
    assert [row.p_toxic > 0.5 for row in predictions] == [False] * 3 + [True] * 3


def test_detects_insults_seen_in_only_two_examples(spark):
    rng = random.Random(0)
    texts = [random_text(rng, 20) for _ in range(40)]
    insults = [INSULTS[1]] * 20 + [INSULTS[2]] * 2
    rows = [(id_, text, 0) for id_, text in enumerate(texts)]
    rows += [
        (100 + id_, f"{texts[id_]} {insult}", 1) for id_, insult in enumerate(insults)
    ]
    model = SeverityModel.fit(make_labelled_examples(spark, rows))
    predictions = predict_toxicity(
        spark, model, ["", texts[-1], f"{texts[-1]} {INSULTS[2]}"]
    )
    assert [row.grade for row in predictions] == [0, 0, 1]


def test_binary_labels_are_graded_by_marker_count(spark):
    rows = [
        (id_, f"word{id_} " + "grumph " * (id_ % 12), int(id_ % 12 > 0))
        for id_ in range(120)
    ]
    graded_rows = grade_by_markers(make_labelled_examples(spark, rows)).collect()
    grades = {row.text.count("grumph"): row.grade for row in graded_rows}
    assert [grades[num_markers] for num_markers in range(12)] == [
        0,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        2,
        2,
        3,
        3,
    ]


@pytest.mark.parametrize(
    "rows, grade", [([], 0), ([(1, "a", 0)], 0), ([(1, "a", 2)], 2)]
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, rows, grade):
    model = SeverityModel.fit(make_labelled_examples(spark, rows))
    assert (
        predict_toxicity(spark, model, ["a", None])
        == [(grade, grade, float(grade > 0))] * 2
    )
    assert predict_toxicity(spark, model, []) == []


def test_detects_held_out_toxic_documents(spark):
    large_dir = data_folder("sf0.1")
    docs = read_documents(spark, large_dir)
    labels = read_labels(spark, large_dir)
    is_held_out = in_fold("doc_id", 0, folds=4)
    examples = sample_labelled_examples(
        docs, labels.filter(~is_held_out), grade="toxic"
    )
    prediction = SeverityModel.fit(grade_by_markers(examples)).predict()
    rows = (
        docs.join(labels.filter(is_held_out), "doc_id")
        .select("toxic", prediction["grade"] > 0)
        .collect()
    )
    assert np.mean([flagged for toxic, flagged in rows if toxic]) >= 0.9
    assert np.mean([flagged for toxic, flagged in rows if not toxic]) <= 0.01


def test_query_scores_every_document(spark, small_dir):
    rows = collect_sorted(document_toxicity(spark, small_dir))
    assert [row[:1] for row in rows] == collect_sorted(
        read_documents(spark, small_dir).select("doc_id")
    )
    assert all(
        0 <= severity <= 3 and toxic == (p > 0.5) for _, severity, _, p, toxic in rows
    )
