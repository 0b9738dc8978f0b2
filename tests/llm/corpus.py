"""Small synthetic test corpora and reference implementations for computing expected results."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import make_df

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Output and intermediate column names used by the operators, plus two that need quoting.
COLLIDING_COLUMNS = (
    *"id row key block bits draw size score shard slot group copies target weight found".split(),
    *"own node set origin digest kept held_out grade lookup coded ids whole _cell _start".split(),
    "dotted.name",
    "with space",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE ",
    "\x00",
    "😀 É é x\x1cy",
    "a b c d e",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))


def random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return make_df(spark, "doc_id bigint, text string", zip(ids, texts, strict=True))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def brute_force_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """Compare all pairs and return (minimum ID in the connected component, degree) per row."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for left, right in combinations(range(len(ids)), 2):
        if has_edge(left, right):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                for node in merged:
                    components[node] = merged
    return [
        (min(ids[node] for node in component), degree)
        for component, degree in zip(components, degrees)
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
