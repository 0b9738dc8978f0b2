from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.jaccard import JaccardJoin, _partition_postings, compute_shingle_sets
from landfall.llm.queries import (
    NEAR_DUPLICATE_LINKS_SQL,
    NEAR_DUPLICATE_TEXTS_SQL,
    near_duplicate_texts,
)
from landfall.llm.signature_tree import Level, SignatureTree
from landfall.llm.tables import read_documents
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    brute_force_components,
    random_text,
    with_colliding_columns,
    split_words,
)
from tests.llm.plain import assert_matches_sql


def make_shingles(text, width):
    words = split_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_dedup(ids, texts, width, threshold_pct):
    sets = [make_shingles(text, width) for text in texts]

    def is_similar(a, b):
        return sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        )

    return [
        (id_, len(shingles), *group)
        for id_, shingles, group in zip(
            ids, sets, brute_force_components(ids, is_similar)
        )
    ]


def make_edge_case_texts():
    rng = random.Random(0)
    base_text = random_text(rng, 120)
    boilerplate = random_text(rng, 60)
    long_text = random_text(rng, 40_000)
    edit_chain = [random_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(mutate_text(rng, edit_chain[-1], 1))
    prefix_words = random_text(rng, 40).split()
    return [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(mutate_text(rng, base_text, rng.randrange(4)) for _ in range(90)),
        *(f"{boilerplate} {random_text(rng, rng.randrange(25))}" for _ in range(60)),
        *(" ".join(prefix_words[:length]) for length in range(40)),
        *(random_text(rng, 9, "ab").replace("b", "a") for _ in range(40)),
        *(
            long_text,
            mutate_text(rng, long_text, 300),
            mutate_text(rng, long_text, 4000),
        ),
    ]


@pytest.mark.parametrize(
    "width, percent, chunk_rows", [(4, 85, 1024), (5, 80, 16), (1, 40, 50)]
)
def test_groups_and_links_match_brute_force(spark, width, percent, chunk_rows):
    texts = make_edge_case_texts()
    ids = random.Random(1).sample(range(-(10**12), 10**12), len(texts))
    docs_df = with_colliding_columns(documents(spark, texts, ids))
    groups_df = JaccardJoin(width, percent / 100, chunk_rows).groups(docs_df)
    assert groups_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(groups_df.collect(), brute_force_dedup(ids, texts, width, percent))


@pytest.mark.parametrize("width, percent, chunk_rows", [(4, 85, 3), (1, 40, 8)])
def test_components_match_brute_force_regardless_of_chunk_size(
    spark, width, percent, chunk_rows
):
    texts = make_edge_case_texts()
    ids = random.Random(1).sample(range(-(10**12), 10**12), len(texts))
    docs_df = with_colliding_columns(documents(spark, texts, ids))
    components_df = JaccardJoin(width, percent / 100, chunk_rows).components(docs_df)
    expected = [row[:3] for row in brute_force_dedup(ids, texts, width, percent)]
    assert_same_rows(components_df.collect(), expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    assignment_counts = []
    original_compare_tiles = JaccardJoin._compare_tiles

    def compare_tiles_spy(join, assignments_df, partners):
        assignment_counts.append(
            assignments_df.selectExpr(f"explode({partners})").count()
        )
        return original_compare_tiles(join, assignments_df, partners)

    monkeypatch.setattr(JaccardJoin, "_compare_tiles", compare_tiles_spy)
    base_text = " ".join(f"w{i}" for i in range(100))
    texts = [f"{base_text} a{doc_id} b{doc_id} c{doc_id}" for doc_id in range(2000)]
    # Each suffixed text meets the similarity threshold only with the document it extends.
    suffixes = {
        doc_id: " ".join(f"x{doc_id}-{i}" for i in range(22))
        for doc_id in range(1000, 1005)
    }
    texts += [f"{texts[doc_id]} {suffix}" for doc_id, suffix in suffixes.items()]
    components_df = JaccardJoin(chunk_rows=20).components(documents(spark, texts))
    assert components_df.select("component_id").distinct().count() == 1
    assert sum(assignment_counts) < 5 * len(texts)


def test_link_counts_match_reference_sql(spark, medium_dir):
    groups_df = JaccardJoin(width=4, threshold=0.85).groups(
        read_documents(spark, medium_dir)
    )
    assert_matches_sql(groups_df, NEAR_DUPLICATE_LINKS_SQL, medium_dir)


def test_query_matches_reference_sql(spark, medium_dir):
    groups_df = near_duplicate_texts(spark, medium_dir)
    assert_matches_sql(groups_df, NEAR_DUPLICATE_TEXTS_SQL, medium_dir)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(2)
    a, b, c = (random_text(rng, 200) for _ in range(3))
    rows = [
        (None, a),
        (7, a),
        (5, a + " x"),
        (1, b),
        (1, b),
        (1, c),
        (2, None),
        (2, None),
    ]
    rows += [(None, "alone"), (None, "twice"), (None, "twice")]
    ids, texts = zip(*rows)
    docs_df = with_colliding_columns(documents(spark, texts, ids))
    deduped_df = JaccardJoin().drop_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(5, a + " x"), (1, b), (1, c), (2, None), (2, None), *rows[-3:-1]]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted(JaccardJoin().groups(documents(spark, []))) == []
    assert collect_sorted(JaccardJoin().components(documents(spark, []))) == []


@given(st.lists(st.text("aAb \n é", max_size=25), max_size=6), st.integers(1, 5))
@settings(deadline=None, database=None)
def test_hash_counts_match_distinct_shingle_counts(texts, width):
    hashes, sizes = compute_shingle_sets(pa.array(texts, pa.string()), width)
    expected = [make_shingles(text, width) for text in texts]
    assert list(sizes) == list(map(len, expected))
    assert len(set(hashes)) == len(set().union(*expected))


def tree_pairs(sets, tags, threshold):
    arrays = (
        pa.array(map(sorted, column), pa.list_(pa.int64())) for column in (sets, tags)
    )
    batches = SignatureTree(*arrays).similar_pairs(threshold)
    return sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))


@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 7), min_size=1),
            st.sets(st.integers(0, 3), max_size=1),
        ),
        min_size=1,
        max_size=70,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
@settings(deadline=None, database=None)
def test_tree_finds_each_similar_pair_with_disjoint_tags_once(rows, threshold):
    sets, tags = zip(*rows)
    expected = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
        and not tags[a] & tags[b]
    ]
    assert tree_pairs(sets, tags, threshold) == expected


def test_tree_prunes_most_pairs(monkeypatch):
    pair_counts = []
    original_promising = Level.promising

    def promising_spy(level, left, right, threshold):
        pair_counts.append(len(left))
        return original_promising(level, left, right, threshold)

    monkeypatch.setattr(Level, "promising", promising_spy)
    sets = [set(range(row // 2 * 50, row // 2 * 50 + 50)) for row in range(512)]
    assert len(tree_pairs(sets, [set()] * 512, Fraction(4, 5))) == 256
    assert sum(pair_counts) < 512 * 511 / 2 / 50


def test_frequent_shingle_is_distributed_across_buckets():
    batches = (
        pa.record_batch(
            {"node": np.arange(start, start + 100), "shingles": [[42]] * 100}
        )
        for start in range(0, 5000, 100)
    )
    bucket_sizes = Counter()
    for row in pa.Table.from_batches(
        _partition_postings(batches, buckets=64)
    ).to_pylist():
        bucket_sizes[row["bucket"]] += len(row["nodes"])
    assert (
        bucket_sizes.total() == 5000
        and 2 <= min(bucket_sizes.values())
        and max(bucket_sizes.values()) < 700
    )
