from __future__ import annotations

import random
from collections import Counter

import pytest

from landfall.llm.mixing import SourceMixer, assign_round_robin_weights, water_fill
from landfall.llm.queries import default_mixer
from tests.comparison import assert_same_rows, make_df, collect_sorted
from tests.llm.corpus import (
    get_executed_plan,
    random_text,
    with_colliding_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while True:
        uncapped = [source for source in sources if source not in targets]
        level = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3.0 * sizes[s] for s in uncapped if level * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return targets | {source: level * weights[source] for source in uncapped}
        targets |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    counts = {"hot": 900, "Z": 4, "": 150, "é": 60, "😀": 200, "￮": 30, None: 120}
    texts = [
        (random_text(rng, rng.randrange(30)), s)
        for s, n in counts.items()
        for _ in range(n)
    ]
    texts += [
        (None, "hot"),
        ("", "silent"),
        (None, "silent"),
        ("long " * 5000, "giant"),
    ]
    return [(id_, *row) for id_, row in enumerate(texts)]


def test_sources_meet_their_capped_targets(spark, rows):
    docs = with_colliding_columns(make_df(spark, SCHEMA, rows))
    quotas = default_mixer(docs).quotas(docs)
    assert "Python" not in get_executed_plan(quotas)
    actual = collect_sorted(quotas)
    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    assert targets["Z"] == 3 * sizes["Z"] and targets["hot"] < sizes["hot"]

    for (id_, text, source), (*id_and_sizes, target, words, copies) in zip(
        rows, actual, strict=True
    ):
        size = len(split_words(text))
        assert id_and_sizes == [id_, size, sizes[source]] and target == pytest.approx(
            targets[source]
        )
        assert words == copies * size and 0 <= copies <= 3
        sampled_words[source] += words
        max_doc_size[source] = max(max_doc_size[source], size)
    assert all(
        abs(sampled_words[s] - targets[s]) <= max_doc_size[s] / 2 + 1e-6 for s in sizes
    )

    shuffled_df = docs.repartition(5)
    mixed_df = default_mixer(shuffled_df).mix(shuffled_df)
    assert mixed_df.dtypes == docs.dtypes
    copies = Counter(id_ for (id_,) in mixed_df.select("doc_id").collect())
    assert copies == Counter({row[0]: row[-1] for row in actual})


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["b", None, "😀", "B", "￮", "", "b"]
    weights = assign_round_robin_weights(
        make_df(spark, "source string", zip(sources)), (5, 2, 1)
    )
    expected = [("", 5.0), ("B", 2.0), ("b", 1.0), ("￮", 5.0), ("😀", 2.0), (None, 1.0)]
    assert_same_rows(weights.collect(), expected)


@pytest.mark.parametrize(
    "budget, targets",
    [(6, [2, 2, 2, 0]), (36, [2, 14, 20, 0]), (1000, [2, 14, 200, 0])],
)
def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, budget, targets
):
    sources = [(1, 1.0), (7, 1.0), (100, 1.0), (500, 0.0)]
    targets_df = water_fill(
        make_df(spark, "source_size bigint, weight double", sources), budget, 2
    )
    assert [row[-1] for row in collect_sorted(targets_df)] == pytest.approx(targets)


def test_mix_keeps_duplicates_and_null_ids_and_drops_unweighted_sources(spark):
    docs = make_df(
        spark,
        SCHEMA,
        [(1, "a b", "x"), (1, "a b", "x"), (None, "c", "x"), (2, "d", "y")],
    )
    weights = make_df(
        spark, "source string, weight double", [("x", 1.0), ("absent", 9.0)]
    )
    mixed_df = SourceMixer(weights, share=5, max_epochs=2).mix(docs)
    assert collect_sorted(mixed_df) == [(None, "c", "x")] * 2 + [(1, "a b", "x")] * 4


def test_target_is_met_when_cutoff_falls_within_duplicate_rows(spark):
    rows = [(id_, "a b", source) for id_ in range(200) for source in ("x", None)]
    rows += (
        [(7, "c d", "x")] * 3000
        + [(None, "e f", None)] * 1000
        + [(None, None, "x")] * 1500
    )
    docs = with_colliding_columns(make_df(spark, SCHEMA, rows))
    mixer = SourceMixer(
        make_df(spark, "source string, weight double", [("x", 1.0), (None, 1.0)])
    )

    quotas = mixer.quotas(docs).filter("size > 0")
    assert collect_sorted(quotas.groupBy("source_size").sum("taken")) == [
        (2400, 4400),
        (6400, 4400),
    ]
    copies = collect_sorted(quotas.select("source_size", "copies").distinct())
    assert copies == [(2400, 1), (2400, 2), (6400, 0), (6400, 1)]

    mixed_df = mixer.mix(docs)
    assert mixed_df.dtypes == docs.dtypes
    non_null_df = mixed_df.filter("text IS NOT NULL")
    assert collect_sorted(non_null_df.groupBy("source").count()) == [
        (None, 2200),
        ("x", 2200),
    ]
    assert collect_sorted(mixer.mix(docs.repartition(3))) == collect_sorted(mixed_df)


def test_empty_input_returns_no_quotas(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert collect_sorted(default_mixer(empty_df).quotas(empty_df)) == []
