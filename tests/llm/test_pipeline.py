from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from landfall.runtime.scratch import materialize
from tests.comparison import make_df
from tests.llm.corpus import mutate_text, random_text, with_colliding_columns

SCHEMA = "doc_id bigint, text string, lang string, source string"


def make_edge_case_rows():
    rng = random.Random(0)
    valid_rows = [
        (id_, random_text(rng, 150, "aeiostn"), "lat", "big") for id_ in range(30)
    ]
    valid_rows += [
        (id_, random_text(rng, 150, "аеиостн"), "cyr", "big") for id_ in range(30, 60)
    ]
    return valid_rows + [
        (60, random_text(rng, 150, "aeiostn"), None, "a small one"),
        (None, random_text(rng, 150, "aeiostn"), "lat", None),
        (61, random_text(rng, 30_000, "aeiostn"), "lat", "big"),
        (70, None, "lat", "big"),
        (71, "", None, None),
        (72, "1 + 2", "lat", "big"),
        (80, valid_rows[0][1].replace(" ", "", 1), "lat", "big"),
        valid_rows[1],
        (90, mutate_text(rng, valid_rows[2][1], 1), "lat", "big"),
        (91, valid_rows[3][1].upper(), "lat", "big"),
    ]


def test_each_stage_produces_expected_rows(spark):
    docs = with_colliding_columns(make_df(spark, SCHEMA, make_edge_case_rows()))
    input_dtypes = docs.dtypes
    id_counts = [Counter(row[0] for row in make_edge_case_rows())]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        id_counts.append(Counter(id_ for (id_,) in docs.select("doc_id").collect()))

    raw, language_filtered, exact_deduped, near_deduped, mixed, encoded = id_counts
    assert sorted(raw - language_filtered) == [70, 71, 72]
    assert sorted(language_filtered - exact_deduped) == [1, 80]
    assert sorted(exact_deduped - near_deduped) == [90, 91]
    assert mixed[60] == mixed[None] == 3 and mixed.keys() < near_deduped.keys()
    assert encoded == mixed and docs.filter("NOT lossless OR n_tokens = 0").isEmpty()


def test_downstream_stages_handle_unfiltered_input(spark):
    docs = with_colliding_columns(make_df(spark, SCHEMA, make_edge_case_rows()[-7:]))
    ids_by_stage = {
        name: sorted(row.doc_id for row in stage(spark, docs, "unused").collect())
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    assert (
        ids_by_stage["exact_dedup"]
        == ids_by_stage["source_mix"]
        == [1, 70, 72, 80, 90, 91]
    )
    assert (
        ids_by_stage["near_dedup"]
        == ids_by_stage["bpe_encoding"]
        == [1, 70, 71, 72, 80, 90, 91]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "lossless"] and result.isEmpty()
    )
