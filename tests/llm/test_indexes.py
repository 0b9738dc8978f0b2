from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.indexes import KeyIndex, WordIndex


@pytest.mark.parametrize("size", [0, 1, 100_000])
def test_key_lookup_requires_matching_tag(size):
    rng = random.Random(0)
    keys = [0, -1, -(2**63), *(rng.randrange(-(2**63), 2**63) for _ in range(60_000))]
    items = [(key, tag) for key in keys for tag in (0, 1, 255)]
    positions = {
        item: position for position, item in enumerate(rng.sample(items, size))
    }
    indexed, queries = (
        np.array(list(pairs), np.int64).reshape(-1, 2).T for pairs in (positions, items)
    )
    actual = KeyIndex([indexed[0]], indexed[1]).find(
        [queries[0]], queries[1].astype(np.uint8)
    )
    assert actual.tolist() == [positions.get(item, size) for item in items]


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_word_lookup_requires_matching_bytes_and_length(share):
    rng = random.Random(0)
    words = [letter * length for letter in "a\0é" for length in range(300)]
    words += ("".join(rng.choices("a\0é", k=rng.randrange(20))) for _ in range(40_000))
    distinct_words = list(dict.fromkeys(words))
    indexed_words = rng.sample(distinct_words, int(share * len(distinct_words)))
    positions = {word: position for position, word in enumerate(indexed_words)}
    actual = WordIndex(pa.array(indexed_words, pa.string())).find(pa.array(words))
    assert actual.tolist() == [
        positions.get(word, len(indexed_words)) for word in words
    ]
