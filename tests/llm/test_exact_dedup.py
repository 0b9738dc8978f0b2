from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from landfall.llm.bloom import BloomFilter
from landfall.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from landfall.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.corpus import documents, get_executed_plan, with_colliding_columns
from tests.llm.plain import assert_matches_sql

LONG_TEXT = "long " * 400_000

# Input doc_id and text, followed by the expected keep_id, group_size and kept.
CASES = [
    (1, None, 3, 3, False),
    (2, "", 3, 3, False),
    (3, " \t\n\x0b\x0c\r", 3, 3, True),
    (5, "ab c", 4, 3, False),
    (4, "a bc", 4, 3, True),
    (None, "abc\n", 4, 3, False),
    (6, "ABC", 6, 1, True),
    (7, "a bc", 7, 1, True),
    (8, "😀 twice", 8, 2, True),
    (8, "😀 twice", 8, 2, False),
    (None, "no id", None, 1, True),
    (9, LONG_TEXT, 10, 2, False),
    (10, LONG_TEXT + " ", 10, 2, True),
]


@pytest.fixture
def docs(spark):
    ids, texts, *_ = zip(*CASES)
    return with_colliding_columns(documents(spark, texts, ids))


@pytest.mark.parametrize("max_blocks", [1, 1 << 20])
def test_groups_are_independent_of_bloom_filter_size(docs, max_blocks):
    def sha256(text):
        return hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()

    expected = [
        (id_, *expected_fields, sha256(text)) for id_, text, *expected_fields in CASES
    ]
    assert_same_rows(
        mark_exact_duplicates(docs, max_blocks=max_blocks).collect(), expected
    )


def test_drop_duplicates_preserves_columns_without_python_udfs(docs):
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and "Python" not in get_executed_plan(
        deduped_df
    )
    expected = [case[:2] for case in CASES if case[-1]]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        collect_sorted(mark_exact_duplicates(empty_df))
        == collect_sorted(drop_exact_duplicates(empty_df))
        == []
    )


def test_bloom_filter_matches_all_duplicates_with_few_false_positives(spark):
    df = spark.range(20_000).union(spark.range(500))
    candidates_df, unique_df = BloomFilter.of_repeats(df, F.xxhash64("id")).split(
        df, F.xxhash64("id")
    )
    assert candidates_df.filter("id < 500").count() == 1000
    assert (
        candidates_df.count() < 1000 + 200
        and candidates_df.count() + unique_df.count() == 20_500
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(unique_df)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        exact_duplicates(spark, medium_dir), EXACT_DUPLICATES_SQL, medium_dir
    )
