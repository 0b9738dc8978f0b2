from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from landfall.llm import context_counts, context_mixing
from landfall.llm.context_counts import (
    BATCH_BYTES,
    BLOCK_BYTES,
    ContextCounts,
    Contexts,
    EventCounts,
)
from landfall.llm.context_mixing import LOG_ODDS_SCALE, STEPS_PER_BIN, ContextMixer
from landfall.llm.lm_scoring import UnigramModel, score_documents
from landfall.llm.queries import document_likelihoods
from landfall.llm.texts import SLICE_BYTES
from landfall.runtime.session import settings
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_colliding_columns,
    split_words,
)


def coded(text):
    return " ".join(split_words(text)).encode() + b"\n"


def reference_baseline(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield len(token_counts), np.count_nonzero(token_counts), counts.total(), score


def reference_contexts(text):
    """Yield (context keys, byte) per encoded byte: the previous 1, 3 and 5 bytes and word prefix."""
    history = b"\n" * 8
    for byte in coded(text):
        contexts = (
            history[-1:],
            history[-3:],
            history[-5:],
            history[max(history.rfind(b" "), 0) :],
        )
        yield [int.from_bytes(context, "big") for context in contexts], byte
        history = history[1:] + bytes([byte])


def reference_counts(texts):
    counts = defaultdict(Counter)
    for text in texts:
        for keys, byte in reference_contexts(text):
            for context in enumerate(keys):
                counts[context][byte] += 1
    return dict(counts)


def reference_bits(model, counts, text):
    """Compute the model's code length sequentially, predicting each bit from preceding input only."""
    weights = np.ones((8, 4))
    gradient = np.zeros((8, 4))
    bits = 0.0
    for position, (keys, byte) in enumerate(reference_contexts(text), start=1):
        for bit_index in range(8):
            prefix = (256 + byte) >> 8 - bit_index
            bit = byte >> 7 - bit_index & 1
            inputs = np.zeros(4)
            for context, key in enumerate(keys):
                bit_counts = [0, 0]
                for symbol, count in counts.get((context, key), {}).items():
                    if (256 + symbol) >> 8 - bit_index == prefix:
                        bit_counts[symbol >> 7 - bit_index & 1] += count
                gate = 2 * int(math.log2(sum(bit_counts) + 1)) + (0 in bit_counts)
                log_odds = LOG_ODDS_SCALE * math.log(
                    (bit_counts[1] + 0.2) / (bit_counts[0] + 0.2)
                )
                inputs[context] = round(model.gate_weights[context, gate] * log_odds)
            inputs = inputs.clip(-127, 127)
            step = int(np.clip(weights[bit_index] @ inputs + 128.5, 0, 255))
            log_odds = (step - 128) / LOG_ODDS_SCALE + model.corrections[
                prefix, step // STEPS_PER_BIN
            ]
            probability = 1 / (1 + math.exp(-log_odds))
            bits -= math.log2(probability if bit else 1 - probability)
            gradient[bit_index] += (probability - bit) * inputs / LOG_ODDS_SCALE
        if position % BLOCK_BYTES == 0:
            weights -= np.clip(model.rate * gradient, -0.1, 0.1)
            gradient[:] = 0
    return bits


def compute_model_bits(model, texts):
    coder = model.coder
    docs = documents(model.counts.table.sparkSession, texts)

    def measure_batch(batch, next_byte_counts):
        measurements = coder.measure(batch["text"].combine_chunks(), next_byte_counts)
        return batch.select(["doc_id"]).append_column(
            "bits", measurements.field("bits")
        )

    bits_df = model.counts.map_texts(
        measure_batch, "doc_id bigint, bits double", docs.coalesce(1)
    )
    return bits_df.toArrow().sort_by("doc_id")["bits"].to_numpy()


@pytest.fixture(scope="module")
def corpus(medium_dir):
    return list(
        dict.fromkeys(
            pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist()
        )
    )


@pytest.fixture(scope="module")
def model(spark_session, corpus):
    return ContextMixer.fit(documents(spark_session, corpus[100:]), max_frequent=5000)


@pytest.fixture(scope="module")
def counts(corpus):
    return reference_counts(corpus[100:])


def test_vectorized_scoring_matches_sequential_reference(model, counts, corpus):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "x" * (BLOCK_BYTES - 1),
        "y" * BLOCK_BYTES,
        *sorted(corpus[:40], key=len)[15:19],
    ]
    expected = [reference_bits(model.coder, counts, text) for text in texts]
    assert compute_model_bits(model, texts) == pytest.approx(expected, rel=1e-3)


def test_scores_are_independent_of_batching_and_cached_contexts(model, corpus):
    fully_cached = model.counts.holding(1 << 40)
    assert 0 < model.counts.frequent.shape[1] <= 5000 < fully_cached.frequent.shape[1]
    copies = BATCH_BYTES // sum(map(len, corpus)) + 1
    expected = np.tile(
        compute_model_bits(replace(model, counts=fully_cached), corpus), copies
    )
    assert compute_model_bits(model, corpus * copies) == pytest.approx(expected)


def test_per_page_predictions_give_same_scores_as_raw_counts(spark, model, corpus):
    texts = [*EDGE_CASE_TEXTS[1:], *corpus[80:120]]
    docs = documents(spark, texts)
    scores = (
        score_documents(docs, model, UnigramModel.fit(docs)).toArrow().sort_by("doc_id")
    )
    assert (
        scores["score"].to_pylist()
        == (compute_model_bits(model, texts) * -math.log10(2)).tolist()
    )


def test_batch_fetches_eight_bytes_per_distinct_pair(spark, model):
    text = "the other one"
    pairs = {
        (*context, byte)
        for keys, byte in reference_contexts(text)
        for context in enumerate(keys)
    }

    def count_fetched_bytes(batch, predictions):
        size = sum(prediction.answers.nbytes for prediction in predictions)
        return batch.select(["doc_id"]).append_column("size", [[size]])

    counts = model.counts.holding(0)
    docs = documents(spark, [text])
    sizes_df = counts.map_texts(
        count_fetched_bytes, "doc_id bigint, size bigint", docs, model.coder.gated
    )
    assert collect_sorted(sizes_df) == [(0, 8 * len(pairs))]


def test_arrow_batch_size_is_limited_during_writes_and_restored(
    spark, small_dir, monkeypatch
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limits = set()
    original_limit = spark.conf.get(config_key)
    original_write = DataFrameWriter.parquet

    def record_limit_and_write(writer, path):
        limits.add(spark.conf.get(config_key))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    document_likelihoods(spark, small_dir)
    assert limits == {str(SLICE_BYTES)}
    assert spark.conf.get(config_key) == original_limit


def test_factorize_pairs_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(context_counts, "SLOT_BITS", 16)
    rng = np.random.default_rng(0)
    keys = rng.choice(rng.integers(-(2**63), 2**63, 50_000), 300_000)
    tags = rng.choice(np.array([0, 1, 255, 65_535], np.uint16), len(keys))
    pair_keys, pair_tags, codes = context_counts.factorize_pairs(keys, tags)
    assert len(pair_keys) == len(set(zip(keys.tolist(), tags.tolist())))
    assert np.array_equal(pair_keys[codes], keys) and np.array_equal(
        pair_tags[codes], tags
    )


def test_frequent_pairs_are_unpacked_once_per_task(spark, model):
    caches = []

    def count_unpacks(batch, predictions):
        caches.append(predictions[0].held)
        return pa.table(
            {"batches": [len(caches)], "times": [len(set(map(id, caches)))]}
        )

    docs = documents(spark, ["a" * BATCH_BYTES] * 3)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result_df = model.counts.map_texts(
            count_unpacks, "batches bigint, times bigint", docs
        )
        assert sorted(collect_sorted(result_df)) == [(1, 1), (2, 1), (3, 1)]


def test_identical_bit_examples_are_aggregated_across_positions():
    symbols = np.tile(np.array([0, 255], np.uint8), 500)
    frequencies = np.full(1000, 3)
    (page,) = context_mixing._build_example_pages(
        np.ones((2, 4, 8, 1000), np.int16), symbols, frequencies
    )
    assert context_counts.deserialize_table(pa.scalar(page))["times"].to_pylist() == [
        [1500] * 16
    ]


@pytest.mark.parametrize("bits", [8, 20])
def test_each_byte_maps_to_correct_event_regardless_of_cache_size(
    monkeypatch, corpus, bits
):
    monkeypatch.setattr(context_counts, "RECENT_BITS", bits)
    texts = [*EDGE_CASE_TEXTS, "\0" * 20, *corpus[:40]]
    blocks = context_counts.TextBlocks(context_counts.coded_texts(pa.array(texts)))
    event_ids = np.empty(blocks.symbols.shape, np.int32)
    longest_contexts, symbols = (
        part[event_ids[blocks.is_coded]]
        for part in Contexts().events(blocks, event_ids)
    )
    keys = np.column_stack(Contexts().keys(longest_contexts)).view(np.uint64)
    expected = [event for text in texts for event in reference_contexts(text)]
    assert list(zip(keys.tolist(), symbols.tolist())) == expected


def test_held_out_text_needs_fewer_bits_than_zlib_and_reversed_text(model, corpus):
    held_out = corpus[:100]
    bits = compute_model_bits(model, held_out)
    assert bits.sum() < 0.85 * 8 * len(zlib.compress(b"".join(map(coded, held_out)), 9))
    assert (
        np.mean(
            compute_model_bits(model, [text[::-1] for text in held_out]) > 1.3 * bits
        )
        >= 0.95
    )


def test_mixer_adapts_to_out_of_distribution_text(model):
    random_texts = [random_text(random.Random(0), 3000)]
    frozen_model = replace(model, coder=replace(model.coder, rate=0.0))
    assert compute_model_bits(model, random_texts) < 0.9 * compute_model_bits(
        frozen_model, random_texts
    )


def test_distributed_context_counts_match_reference(spark, corpus, counts):
    docs = documents(spark, corpus[100:] * 3).repartition(5)
    fully_cached = ContextCounts.of(
        EventCounts.count(docs, "text", Contexts())
    ).holding(1 << 40)
    actual = defaultdict(dict)
    for key, context, byte, *fold_counts in fully_cached.frequent.T.tolist():
        actual[context, key % 2**64][byte] = sum(fold_counts) / 3
    assert fully_cached.pages > 1
    assert actual == counts


def test_gates_and_calibration_fit_long_texts_without_duplicate_leakage(spark):
    # Synthetic noise: a text can only be predicted from its own duplicates.
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcdefgh", k=17_000)) for _ in range(13)]
    model = ContextMixer.fit(documents(spark, texts[1:] * 20).coalesce(2), rate=0.0)
    assert model.coder.corrections.any()
    assert compute_model_bits(model, texts[:1]) / 17_000 == pytest.approx([3], abs=0.02)


@pytest.mark.parametrize("max_frequent", [0, 40, 1 << 18])
def test_baseline_is_exact_for_edge_cases_regardless_of_cache_size(spark, max_frequent):
    rng = random.Random(0)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "w" * 500,
        *(random_text(rng, 50, "abC") for _ in range(30)),
    ]
    texts = [
        *train_texts,
        *EDGE_CASE_TEXTS,
        "unseen words",
        random_text(rng, 60_000, "abcd"),
    ]
    train_df = documents(spark, train_texts)
    docs = documents(spark, texts, [None] * len(texts))
    baseline = UnigramModel.fit(
        with_colliding_columns(train_df), max_frequent=max_frequent
    )
    model = ContextMixer.fit(
        with_colliding_columns(train_df), max_frequent=max_frequent
    )
    rows = score_documents(with_colliding_columns(docs), model, baseline).collect()
    assert_same_rows((row[1:5] for row in rows), reference_baseline(train_texts, texts))
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in rows)


def test_untrained_model_uses_eight_bits_per_byte(spark):
    empty_df = documents(spark, [])
    models = ContextMixer.fit(empty_df), UnigramModel.fit(empty_df)
    assert collect_sorted(score_documents(empty_df, *models)) == []
    scores = score_documents(documents(spark, ["a b"]), *models)
    assert_same_rows(scores.collect(), [(0, 3, 0, 0, 0.0, -32 * math.log10(2), 8.0)])


def test_query_excludes_held_out_documents_from_training(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    held_out = [zlib.crc32(b"%d" % id_) % 5 == 1 for id_ in docs["doc_id"]]
    train_texts = [
        text for text, is_held_out in zip(docs["text"], held_out) if not is_held_out
    ]
    rows = zip(docs["doc_id"], held_out, reference_baseline(train_texts, docs["text"]))
    expected = [(id_, is_held_out, *baseline) for id_, is_held_out, baseline in rows]
    actual = document_likelihoods(spark, small_dir).collect()
    assert_same_rows((row[:6] for row in actual), expected)
