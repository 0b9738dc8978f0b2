from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.quality import ABSTAIN, LabelModel, QualityClassifier, SurfaceFeatures
from landfall.llm.queries import document_quality
from landfall.llm.tables import read_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_colliding_columns,
)


def scores(spark, model, texts):
    return [
        score for (score,) in documents(spark, texts).select(model.score()).collect()
    ]


def junk(rng):
    """Generate synthetic, deliberately corrupted texts."""
    text = random_text(rng, 60)
    return [
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
        f"{text[:5]} " * 60,
    ]


def test_em_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, ~true_labels)
    votes = np.where(rng.random(votes.shape) < 0.3, ABSTAIN, votes)
    model = LabelModel.fit(*np.unique(votes @ 3 ** np.arange(5), return_counts=True), 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.prior == pytest.approx([0.7, 0.3], abs=0.015)


def test_surface_features_match_hand_computed_values():
    features = SurfaceFeatures(pa.array(["no no", "no no no GO $$", ""])).measures
    assert {name: values[1] for name, values in features.items()} == pytest.approx(
        {
            "alphanumeric": 0.8,
            "symbols": 0.2,
            "capitals": 0.2,
            "plain_words": 0.6,
            "bare_marks": 0.2,
            "stutters": 0.4,
            "repeated_pairs": 0.2,
            "repeated_triples": 0.0,
            "length": 0.05,
        }
    )


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    rows = document_quality(spark, medium_dir).join(
        read_labels(spark, medium_dir), "doc_id"
    )
    rows = rows.collect()
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.98
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.1


def test_classifier_fits_and_scores_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS * 2, *(random_text(rng, 60) for _ in range(100))]
    texts += [text for _ in range(8) for text in junk(rng)]
    model = QualityClassifier.fit(
        with_colliding_columns(documents(spark, texts, [None] * len(texts)))
    )
    text_with_spam_suffix = random_text(rng, 500) + " buy$$$" * 300_000
    assert (
        min(scores(spark, model, [random_text(rng, 50), random_text(rng, 300_000)]))
        > 0.9
    )
    assert max(scores(spark, model, [*junk(rng), text_with_spam_suffix])) < 0.1
    assert scores(spark, model, [None, "", " \n"]) == [0, 0, 0]


def test_clean_corpus_scores_high_and_empty_corpus_gives_neutral_model(spark):
    texts = [random_text(random.Random(seed), 60) for seed in range(40)]
    assert (
        min(scores(spark, QualityClassifier.fit(documents(spark, texts)), texts)) > 0.9
    )
    untrained_model = QualityClassifier.fit(documents(spark, []))
    assert (
        scores(spark, untrained_model, ["some text"]) == [0.5]
        and scores(spark, untrained_model, []) == []
    )
