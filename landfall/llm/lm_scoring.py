"""Document scoring by likelihood under language models trained on a corpus.

The main model is a context mixer, reported alongside an exact unigram baseline over the same
tokens: the words, with A-Z lowercased, and one end token per text. The vocabulary is unbounded, so
it stays in a DataFrame. Tasks hold only the most frequent words in memory; the rest are looked up
with a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.context_counts import Predictions
from landfall.llm.context_mixing import CODE_LENGTH_TYPE, LARGE_ROW_CONF, ContextMixer
from landfall.llm.indexes import WordIndex
from landfall.llm.texts import (
    list_array,
    lengths_to_run_ids,
    map_text_partitions,
    struct_array,
    extract_word_lists,
)
from landfall.runtime.scratch import materialize
from landfall.runtime.session import settings
from landfall.runtime.tasks import TASK_BYTES, bounded_tasks

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""
SMOOTHING = 0.5
SLICES_PER_COUNT = 48
LONGEST_FREQUENT_WORD = 64

# Let AQE use a shuffled hash join, avoiding a sort, when every partition of one side is small.
HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(TASK_BYTES)
}

LOOKUP_TYPE = (
    "struct<n_tokens: bigint, n_known: bigint, gain: double, rare: array<string>>"
)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts in order, and the token count per text."""
    word_lists = extract_word_lists(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.string())
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    if not len(words):
        return pa.repeat(END_TOKEN, len(texts)), lengths + 1
    # The end token is empty, so repeating an offset inserts it.
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset)
    ends = np.cumsum(lengths)
    offsets = pa.py_buffer(np.insert(offsets, ends, offsets.take(ends)))
    return (
        pa.StringArray.from_buffers(len(words) + len(texts), offsets, data),
        lengths + 1,
    )


def _count_tokens(parts: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
    token_arrays = (_tokenize(texts)[0] for texts in parts)
    while chunks := list(islice(token_arrays, SLICES_PER_COUNT)):
        yield pa.record_batch(
            pa.chunked_array(chunks).value_counts().flatten(), ["token", "count"]
        )


@dataclass(frozen=True)
class UnigramModel:
    """A unigram language model with additive smoothing.

    ``vocabulary`` holds each ``token`` with its ``gain``: its log10 probability minus that of an
    unseen token. ``frequent`` is the subset that tasks hold in memory.
    """

    vocabulary: DataFrame
    frequent: pa.Table
    tokens: int
    distinct: int

    @classmethod
    def fit(
        cls, docs: DataFrame, text_col: str = "text", max_frequent: int = 1 << 18
    ) -> UnigramModel:
        """Count the tokens of all ``docs``. ``max_frequent`` affects the cost, not the scores."""
        counts = map_text_partitions(
            _count_tokens, "token string, count bigint", docs, text_col
        )
        # Tasks already pre-aggregate, so a partial aggregation before the shuffle saves little.
        counts = (
            counts.repartition("token")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )
        with settings(docs.sparkSession, LARGE_ROW_CONF):
            counts = materialize(counts, "vocabulary")
        vocabulary = counts.select(
            "token", F.log10(F.col("count") / SMOOTHING + 1).alias("gain")
        )

        # Counts fall into at most a few hundred log-scale bins. Take whole bins while they fit.
        magnitude = F.floor(F.log2("count") * 4).alias("magnitude")
        histogram = (
            counts.groupBy(magnitude).agg(F.count("*"), F.sum("count")).collect()
        )
        vocab_size = 0
        num_tokens = 0
        min_magnitude = math.inf
        for bin_magnitude, bin_size, occurrences in sorted(histogram, reverse=True):
            vocab_size = vocab_size + bin_size
            num_tokens = num_tokens + occurrences
            min_magnitude = (
                bin_magnitude if vocab_size <= max_frequent else min_magnitude
            )
        is_frequent = (magnitude >= min_magnitude) & (
            F.octet_length("token") <= LONGEST_FREQUENT_WORD
        )
        return cls(
            vocabulary, vocabulary.filter(is_frequent).toArrow(), num_tokens, vocab_size
        )

    def look_up(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that maps each text to a ``LOOKUP_TYPE`` struct.

        The struct holds the totals for the text's frequent tokens and a list of its other tokens.
        """
        frequent_index = WordIndex(self.frequent["token"].combine_chunks())
        gains = np.append(self.frequent["gain"].to_numpy(), 0.0)

        def look_up_slice(texts: pa.Array) -> pa.Array:
            tokens, lengths = _tokenize(texts)
            token_ids = frequent_index.find(tokens)
            text_indices = lengths_to_run_ids(lengths)
            rare_indices = np.flatnonzero(token_ids == len(frequent_index.words))
            rare_counts = np.bincount(
                text_indices.take(rare_indices), minlength=len(texts)
            )
            return struct_array(
                n_tokens=lengths,
                n_known=lengths - rare_counts,
                gain=np.bincount(text_indices, gains.take(token_ids), len(texts)),
                rare=list_array(tokens.take(rare_indices), rare_counts),
            )

        return look_up_slice

    def finish(self, rows: DataFrame) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` and ``base_score`` from the ``lookup`` column."""
        rows = materialize(
            rows.withColumn("row", F.monotonically_increasing_id()), "lookups"
        )
        rare_totals = (
            rows.select("row", F.explode("lookup.rare").alias("token"))
            .join(self.vocabulary, "token")
            .groupBy("row")
            .agg(F.count("*").alias("rare_known"), F.sum("gain").alias("rare_gain"))
        )
        with bounded_tasks(rows.sparkSession), settings(
            rows.sparkSession, HASH_JOIN_CONF
        ):
            rare_totals = materialize(rare_totals, "gains")
        unseen_log_prob = math.log10(
            SMOOTHING / (self.tokens + SMOOTHING * (self.distinct + 1))
        )
        gain = F.col("lookup.gain") + F.coalesce("rare_gain", F.lit(0.0))
        return rows.join(rare_totals, "row", "left").withColumns(
            {
                "n_tokens": F.col("lookup.n_tokens"),
                "n_known": F.col("lookup.n_known") + F.coalesce("rare_known", F.lit(0)),
                "base_score": F.col("lookup.n_tokens") * unseen_log_prob + gain,
            }
        )


def score_documents(
    docs: DataFrame,
    model: ContextMixer,
    baseline: UnigramModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and the likelihood scores of its full text; null counts as empty.

    ``n_tokens`` counts the text's tokens, ``n_known`` those seen in training, and ``train_tokens``
    all tokens in the training corpus. ``base_score`` and ``score`` are the log10 probabilities
    under the baseline and the model. ``bits_per_byte`` is the model's code length per byte, which
    is comparable across text lengths. Rows are scored independently, even with null or duplicate
    ids. Other columns are ignored.
    """
    look_up, coder = baseline.look_up(), model.coder

    def score_batch(batch: pa.Table, predictions: list[Predictions]) -> pa.Table:
        texts = batch["text"].combine_chunks()
        code_lengths = coder.measure(texts, predictions)
        return pa.table(
            {"id": batch["id"], "lookup": look_up(texts), "code": code_lengths}
        )

    valid_text = F.coalesce(F.make_valid_utf8(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), valid_text.alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lookup {LOOKUP_TYPE}, code {CODE_LENGTH_TYPE}"
    with settings(docs.sparkSession, LARGE_ROW_CONF):
        scored = baseline.finish(
            model.counts.map_texts(score_batch, schema, rows, coder.gated)
        )
    return scored.select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        F.lit(baseline.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        (F.col("code.bits") * -math.log10(2)).alias("score"),
        (F.col("code.bits") / F.col("code.n_bytes")).alias("bits_per_byte"),
    )
