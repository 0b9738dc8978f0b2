"""Operator tests using handwritten rows and brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from landfall.model import DayColumn, Dimension, StarSchema
from landfall.operators.conform import conform, compute_quality_metrics
from landfall.operators.dimensions import Dimensions
from landfall.operators.graph import connected_components, resolve_chains
from landfall.operators.precedence import merge_labels
from landfall.operators.sampling import simple_random_sample
from landfall.operators.series import fill_gaps
from landfall.operators.similarity import nearest_by_cosine, match_within_one_edit
from tests.comparison import assert_same_rows, make_df, collect_sorted

SHOPS = Dimension("shops", "shop_id", ("shop_name",), "shop", "0", numeric=True)
SALES = StarSchema(
    fact_name="sales",
    columns={
        "sale": "bigint",
        "year": "int",
        "month": "int",
        "shop": "int",
        "day": "int",
    },
    key="sale",
    partition_by=("year", "month"),
    dimensions=(SHOPS,),
    days=(DayColumn("sold", "day", "sold_on", 100, fallback=("year", "month")),),
    calendar_date="sold_on",
)


def test_conform_supports_custom_star_schema_without_join_fanout(spark):
    keys = ["01", "1", "2", "2", "x", None]
    shops_df = make_df(
        spark, "shop_id string, shop_name string", [(key, "Shop") for key in keys]
    )
    sales_df = make_df(
        spark,
        "sale bigint, year int, month int, shop int, day int, source_file string",
        [
            (1, 2016, 8, 1, 100, "f"),
            (2, 2016, 8, 2, 101, "f"),
            (3, 2016, 13, 77, None, "f"),
            (4, 2016, 8, None, 0, "f"),
        ],
    )
    conformed_df = conform(sales_df, SALES, Dimensions(lambda _: shops_df))
    assert collect_sorted(
        conformed_df.select("sale", "shop_id", "sold_on", "invalid_shop")
    ) == [
        (1, "01", date(1960, 4, 10), None),
        (2, "2", date(2016, 8, 1), None),
        (3, "0", None, 77),
        (4, "0", date(1960, 1, 1), None),
    ]
    metrics = collect_sorted(compute_quality_metrics(conformed_df, SALES))
    assert metrics == [("f", "shops", 1, 2, 0), ("f", "sold", 1, 1, 1)]


def test_audit_reports_an_empty_dimension(spark):
    empty_dimensions = Dimensions(
        lambda _: make_df(spark, "shop_id string, shop_name string", [])
    )
    assert collect_sorted(empty_dimensions.audit(SHOPS)) == [
        ("shops", 0, 0, 0, 0, False, True)
    ]


def test_placeholders_are_replaced_only_when_secondary_label_exists(spark):
    primary = [
        ("both", "Kept"),
        ("marked", "Void 1"),
        ("alone", "Void 2"),
        ("case", "void 3"),
    ]
    secondary = [
        ("both", "x"),
        ("marked", "a"),
        ("marked", "b"),
        ("case", "x"),
        ("new", ""),
    ]
    source_dfs = (
        make_df(spark, "k string, label string", rows) for rows in (primary, secondary)
    )
    assert dict(merge_labels(*source_dfs, "k", "label", ["Void"]).collect()) == {
        "both": "Kept",
        "marked": "b",
        "alone": "Void 2",
        "case": "void 3",
        "new": "",
    }


def test_fills_leading_interior_and_trailing_gaps(spark):
    counts_df = make_df(
        spark, "k string, day int, n bigint", [("a", 2, 7), ("a", 4, 8), (None, 5, 9)]
    )
    expected = [("a", day, {2: 7, 4: 8}.get(day, 0)) for day in range(1, 6)]
    expected += [(None, day, 9 * (day == 5)) for day in range(1, 6)]
    assert_same_rows(fill_gaps(counts_df, ["k"], "day", 1, 5).collect(), expected)


def test_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(f"n{i}", f"n{i + 1}") for i in range(70)]
    cycles = [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("into", "a"),
        ("self", "self"),
        ("still", None),
    ]
    resolved_df = resolve_chains(
        make_df(spark, "id string, next string", chain + cycles), "id", "next"
    )
    expected = [(f"n{i}", "n70", 70 - i) for i in range(70)] + [("still", "still", 0)]
    assert_same_rows(
        resolved_df.collect(),
        expected + [(node, None, None) for node, _ in cycles[:-1]],
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(300)] + [(-1, -i) for i in range(2, 300)]
    edges += [(rng.randint(1000, 1300), rng.randint(1301, 1600)) for _ in range(250)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    actual = {}
    for node, component in components_df.collect():
        actual.setdefault(component, []).append(node)
    expected = set(map(frozenset, component_by_node.values()))
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_finds_all_matches_within_edit_distance_one(spark):
    words = [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product("aé😀", repeat=n)
    ]

    def generate_edits(word):
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        return {
            prefix + char + suffix
            for prefix, suffix in splits
            for char in ("", *"aé😀")
        }

    texts = [*words, "aaaa", "aaaaa", "x"]
    left_df = make_df(spark, "text string", zip(texts))
    right_df = make_df(spark, "word string", zip(words))
    matches_df = match_within_one_edit(left_df, "text", right_df, "word", [])
    expected = [
        (t, w, int(t != w)) for t in texts for w in words if w in generate_edits(t)
    ]
    assert_same_rows(matches_df.collect(), expected)


def test_blocked_cosine_search_matches_brute_force(spark):
    weights = np.random.default_rng(0).integers(0, 3, (40, 4)) * (
        np.arange(40)[:, None] % 3 + 1
    )
    weights = {f"p{index:02}": row for index, row in enumerate(weights) if row.any()}
    entries = [
        (item, f"f{i}", int(row[i])) for item, row in weights.items() for i in range(4)
    ]
    entries = [entry for entry in entries if entry[2]]
    normalized = {item: row / np.linalg.norm(row) for item, row in weights.items()}
    expected = []
    for item in normalized:
        cosines = {
            peer: float(normalized[item] @ normalized[peer])
            for peer in normalized
            if peer != item
        }
        peers = filter(cosines.get, cosines)
        ranked = sorted(peers, key=lambda peer: (-round(cosines[peer], 9), peer))
        expected += [
            (item, rank, peer, cosines[peer]) for rank, peer in enumerate(ranked[:5], 1)
        ]
    profiles_df = make_df(
        spark, "port string, f string, n int", [*entries, ("lonely", "own", 1)]
    )
    assert_same_rows(
        nearest_by_cosine(profiles_df, "port", "f", "n", 5, block=6).collect(), expected
    )


def test_sample_depends_on_rows_and_seed_but_not_on_partitioning(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, NULL, id) AS value")
    sample = collect_sorted(simple_random_sample(df, 600, seed=1))
    assert sample == collect_sorted(
        simple_random_sample(df.repartition(5), 600, seed=1)
    )
    assert sample != collect_sorted(simple_random_sample(df, 600, seed=2))
    counts = Counter(sample)
    assert (
        len(sample) == 600
        and 150 < counts.pop((None,)) < 250
        and set(counts.values()) == {1}
    )


def test_sample_size_above_row_count_returns_all_rows(spark):
    df = spark.range(50).selectExpr("id DIV 10 AS value")
    assert collect_sorted(simple_random_sample(df, 51, seed=0)) == collect_sorted(df)
