from __future__ import annotations

import hashlib
import json
import os
import random
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm.bpe import StreamingDecoder, StreamingEncoder, MergeWindow, Vocabulary
from landfall.llm.queries import TOKENIZER_FILE, default_tokenizer, token_digests
from tests.comparison import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    with_colliding_columns,
)

FRAGMENTS = [
    *" \n\t\x1c\x85 　'lsrev7é中😀.=",
    *(
        "'ll",
        "'re",
        "    ",
        "the",
        "123456",
        "......",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text("utf-8")


@pytest.fixture(scope="module")
def library(content):
    return Tokenizer.from_str(content)


@pytest.fixture(scope="module")
def vocabulary(content):
    return Vocabulary.from_json(content)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def feed_in_chunks(transducer, items, chunk_size):
    outputs = [
        transducer.feed(items[start : start + chunk_size])
        for start in range(0, len(items), chunk_size)
    ]
    return [
        item
        for output in [*outputs, transducer.feed(items[:0], final=True)]
        for item in output
    ]


@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    st.integers(1, 9),
)
@settings(max_examples=600, deadline=None, database=None)
def test_token_ids_match_reference_for_any_chunk_size(library, vocabulary, text, size):
    assert feed_in_chunks(
        StreamingEncoder(vocabulary), text, size
    ) == reference_token_ids(library, text)


def test_encoding_matches_reference_across_unicode_planes(library, vocabulary):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000, 3),
        *range(0x20000, sys.maxunicode, 997),
    ]
    text = "".join(
        f"a{chr(code_point)}'s {chr(code_point)}." for code_point in code_points
    )
    assert list(
        StreamingEncoder(vocabulary).feed(text, final=True)
    ) == reference_token_ids(library, text)


@pytest.mark.parametrize(
    "alphabet", ["a", " ", "=-", "0123456789", "theandoring", "ÃÂ"]
)
def test_long_pretoken_is_encoded_in_constant_memory(library, vocabulary, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=30_000))
    encoder, ids = StreamingEncoder(vocabulary), []
    for start in range(0, len(text), 1000):
        ids += encoder.feed(text[start : start + 1000])
        assert (
            encoder.held
            <= vocabulary.lookahead + max(map(len, vocabulary.spellings)) + 64
        )
    assert [*ids, *encoder.feed("", final=True)] == reference_token_ids(library, text)


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    token_bytes = [bytes([byte]) for byte in range(256)]
    candidate_ids = list(b"abc")
    merges = {}
    while len(merges) < 8:
        if (
            pair := (rng.choice(candidate_ids), rng.choice(candidate_ids))
        ) not in merges:
            merges[pair] = len(token_bytes)
            candidate_ids.append(len(token_bytes))
            token_bytes.append(token_bytes[pair[0]] + token_bytes[pair[1]])
    vocabulary = Vocabulary(
        token_bytes, [(*pair, id_) for pair, id_ in merges.items()], {}
    )
    data = b"".join(token_bytes[rng.choice(candidate_ids)] for _ in range(900))
    window = MergeWindow(vocabulary)
    ids = [id_ for byte in data for id_ in window.feed(bytes([byte]), final=False)]
    assert ids + window.feed(b"", final=True) == vocabulary.merge(data)


def test_lookahead_covers_full_length_of_merge_chain():
    pairs = [b"de", b"cd", b"bc", b"ab"]
    merges = [(*pair, 256 + rank) for rank, pair in enumerate(pairs)]
    vocabulary = Vocabulary([bytes([byte]) for byte in range(256)] + pairs, merges, {})
    assert vocabulary.lookahead == 4
    assert vocabulary.merge(b"abcd")[0] != vocabulary.merge(b"abcde")[0]


def test_invalid_utf8_decoding_matches_reference(library, vocabulary):
    rng = random.Random(0)
    decoder = StreamingDecoder(vocabulary)
    for _ in range(300):
        ids = [rng.randrange(rng.choice([256, 256, 50_300])) for _ in range(20)] + [
            50_256,
            127,
        ]
        expected = library.decode(ids, skip_special_tokens=False)
        assert "".join(feed_in_chunks(decoder, ids, rng.randint(1, 5))) == expected


def test_rejects_unsupported_tokenizer_config(content):
    with pytest.raises(ValueError):
        Vocabulary.from_json(
            json.dumps(json.loads(content) | {"normalizer": {"type": "NFC"}})
        )


def test_edge_case_rows_round_trip_without_shuffle(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> b",
        random_text(random.Random(0), 60_000),
    ]
    docs = with_colliding_columns(documents(spark, texts, [None] * len(texts)))
    tokenizer = default_tokenizer(spark)
    tokenized_df = docs.select("text", tokenizer.encode().alias("ids"))
    tokenized_df = tokenized_df.withColumn("decoded", tokenizer.decode())
    assert "Exchange" not in get_executed_plan(tokenized_df)
    assert list(map(tuple, tokenized_df.collect())) == [
        (t, reference_token_ids(library, t), t or "") for t in texts
    ]
    null_ids_df = make_df(spark, "ids array<int>", [(None,), ([None, 64],)])
    assert collect_sorted(null_ids_df.select(tokenizer.decode())) == [("",), ("a",)]
    assert collect_sorted(documents(spark, []).select(tokenizer.round_trip())) == []


def test_token_digests_match_reference(spark, small_dir, library):
    def compute_digests(row):
        ids = reference_token_ids(library, row["text"])
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    assert collect_sorted(token_digests(spark, small_dir)) == sorted(
        map(compute_digests, docs)
    )
