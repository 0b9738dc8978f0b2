from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from landfall.llm.language import LanguageIdentifier, fit_temperature
from landfall.llm.queries import document_languages
from landfall.llm.sampling import stratified_sample
from landfall.llm.sparse import softmax
from tests.comparison import make_df, collect_sorted
from tests.llm.corpus import documents, random_text, with_colliding_columns

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"lat": "aeioustrn", "cyr": "аеиоустрн", "han": "天地人山水日月"}


def labelled(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 30, ALPHABETS[lang]), lang)
        for lang in ["lat", "cyr"] * 40 + ["han"] * 3
    ]
    rows += [(None, "lat"), ("", "cyr"), ("123", "digits"), ("no label", None), rows[0]]
    return with_colliding_columns(make_df(spark, "text string, lang string", rows))


def predictions(spark, model, texts):
    return [
        tuple(row[0])
        for row in documents(spark, texts).select(model.predict()).collect()
    ]


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    docs_by_id = {row["doc_id"]: row for row in table.to_pylist()}
    rows = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    accuracy = np.mean(
        [row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in held_out_rows]
    )
    assert (
        accuracy >= 0.98
        and abs(np.mean([row.score for row in held_out_rows]) - accuracy) < 0.04
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    rng = random.Random(1)
    model = LanguageIdentifier.fit(labelled(spark))
    assert model.languages == ["cyr", "han", "lat"]
    assert len(model.linear.weights) < (model.idf < model.idf.max()).sum()
    mixed_text = "ae " * 2000 + random_text(rng, 200_000, ALPHABETS["cyr"])
    texts = [
        random_text(rng, 9, ALPHABETS["lat"]).upper(),
        random_text(rng, 9, ALPHABETS["han"]),
        mixed_text,
    ]
    actual = predictions(spark, model, [*texts, None, "", "12 + 3 😀"])
    assert [lang for lang, _ in actual[:3]] == ["lat", "han", "cyr"]
    assert (
        all(0.5 < score <= 1 for _, score in actual[:3])
        and actual[3:] == [("und", 0.0)] * 3
    )
    refitted_model = LanguageIdentifier.fit(labelled(spark).repartition(3))
    assert predictions(spark, refitted_model, texts) == actual[:3]

    docs_df = with_colliding_columns(
        documents(spark, [*texts[:2], texts[0], None], [None, 1, None, 2])
    )
    filtered_df = model.keep_identified(docs_df, languages=["lat"])
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and [row.text for row in filtered_df.collect()] == [texts[0]] * 2
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("word", "xx")], ("xx", 1.0))]
)
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    model = LanguageIdentifier.fit(make_df(spark, "text string, lang string", rows))
    assert predictions(spark, model, ["some text"]) == [expected]
    assert predictions(spark, model, []) == []


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    targets = rng.multinomial(1, softmax(logits))
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, 0.1)


def test_stratified_sample_is_bounded_and_keeps_rare_labels(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 5, 'rare', 'hot') AS label")
    sample = stratified_sample(df, "label", max_rows=400).collect()
    assert 150 < len(sample) <= 400 and sum(row.label == "rare" for row in sample) == 5
    assert sum(row.weight for row in sample) == pytest.approx(20_000, rel=0.2)
