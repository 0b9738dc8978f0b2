"""A bit-level language model based on logistic context mixing (see Mahoney, "Data Compression
Explained", chapter 4).

Texts are normalised before coding: A-Z is lowercased, words are separated by a single space and a
line feed is appended. Each bit is predicted from several contexts: the last few bytes and the
current word prefix.

* **Predictors.** Spark counts the bytes that follow each context across the training corpus. The
  counts are exact and determine each bit's log-odds.
* **Gates.** A predictor's weight is selected by how much evidence it has for the bit.
* **Online mixer.** A second set of weights, selected by bit position, is updated by gradient descent
  after each block of the text being scored. These weights are reset for every text.
* **Refinement.** An adaptive map corrects the mixed log-odds, given the byte's earlier bits.

Predictions depend only on preceding data, so the total is a true code length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.context_counts import (
    BLOCK_BYTES,
    BLOCK_BATCH_SIZE,
    COUNTS,
    KEY,
    SYMBOL,
    TextBlocks,
    ContextCounts,
    Contexts,
    EventCounts,
    NextByteCounts,
    Predictions,
    coded_texts,
    factorize_pairs,
    pack,
    deserialize_table,
)
from landfall.llm.texts import (
    SLICE_BYTES,
    list_array,
    lengths_to_offsets,
    steps,
    struct_array,
)
from landfall.runtime.scratch import materialize, scratch_scope
from landfall.runtime.session import settings

# Log-odds are quantised to signed bytes in steps of 1 / LOG_ODDS_SCALE.
LOG_ODDS_SCALE = 12
EVIDENCE_LEVELS = 48
NUM_GATES = 2 * EVIDENCE_LEVELS
STEPS_PER_BIN = 16
NUM_BINS = 256 // STEPS_PER_BIN

EVENTS_PER_SORT = 1 << 17
BITS_PER_PAGE = 1 << 14
# Number of Newton iterations. Each is a full pass over the training examples.
GATE_STEPS = 5
MAP_STEPS = 2

# Indexed by bit position and byte value: a leading 1, the preceding bits and the bit itself.
BIT_PREFIXES = (np.arange(256, 512) >> np.arange(7, -1, -1)[:, None]).astype(np.int16)

# Spark's default batch sizes assume thousands of short rows, but here a row is a whole text or page.
# Every step ends in a table or a sum, so its shuffle files are never reused and can be cleaned up.
LARGE_ROW_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

CODE_LENGTH_TYPE = "struct<bits: double, n_bytes: bigint>"


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def compute_bit_predictors(
    zeros: np.ndarray, ones: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds of a 1 and the evidence-based gate index for the given bit counts."""
    evidence = np.minimum(np.log2(zeros + ones + 1), EVIDENCE_LEVELS - 1).astype(
        np.uint8
    )
    return np.log((ones + 0.2) / (zeros + 0.2)), 2 * evidence + (zeros * ones == 0)


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first column and each column that differs from the previous one."""
    return np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))


def _build_example_pages(
    predictors: np.ndarray, symbols: np.ndarray, counts: np.ndarray
) -> Iterator[bytes]:
    """Yield serialised pages of bit examples, grouped into runs with identical gates.

    Duplicate examples are merged and their counts summed. ``predictors`` holds the log-odds and the
    gates, each indexed by context, bit and event.
    """
    log_odds, gates = predictors.reshape(*predictors.shape[:2], -1)
    gates = gates.astype(np.uint8)
    bits = np.vstack([log_odds, BIT_PREFIXES.take(symbols, axis=1).ravel()])
    # Sorting on the low byte of each value is enough to make nearly all duplicates adjacent.
    order = np.lexsort(
        [*log_odds[::-1].astype(np.uint8), bits[-1].astype(np.uint8), *gates]
    )
    gates = gates.take(order, axis=1)
    bits = bits.take(order, axis=1)
    group_starts = np.flatnonzero(_mark_run_starts(gates) | _mark_run_starts(bits))
    counts = np.diff(
        lengths_to_offsets(np.tile(counts, 8).take(order))[
            np.append(group_starts, len(order))
        ]
    )
    for page_slice in steps(len(group_starts), BITS_PER_PAGE):
        page_gates = gates.take(group_starts[page_slice], axis=1)
        run_starts = np.flatnonzero(_mark_run_starts(page_gates))
        fields = {
            "bits": bits.take(group_starts[page_slice], axis=1),
            "times": counts[page_slice].astype(
                np.min_scalar_type(counts[page_slice].max())
            ),
            "gates": page_gates.take(run_starts, axis=1),
            "starts": run_starts,
        }
        yield pack(
            pa.table(
                {name: list_array(x.ravel(), [x.size]) for name, x in fields.items()}
            )
        )


def _build_training_examples(counts: ContextCounts, events: EventCounts) -> DataFrame:
    """Build pages of bit examples for each fold, with out-of-fold predictions."""
    contexts = counts.contexts

    def predict_out_of_fold(
        entries: np.ndarray, next_byte_counts: list[NextByteCounts]
    ) -> pa.Table:
        pages = []
        for fold, fold_counts in enumerate(entries[COUNTS]):
            longest_keys = entries[KEY, fold_counts > 0]
            symbols = entries[SYMBOL, fold_counts > 0].astype(np.uint8)
            fold_counts = fold_counts[fold_counts > 0]
            predictors = np.empty((2, len(contexts), 8, len(symbols)), np.int16)
            for context, keys in enumerate(contexts.keys(longest_keys)):
                *pairs, codes = factorize_pairs(keys, symbols)
                pair_predictors = np.empty((len(pairs[0]), 2, 8), np.int16)
                for batch, zeros, ones in next_byte_counts[context].bit_counts(
                    *pairs, fold
                ):
                    log_odds, gates = compute_bit_predictors(zeros, ones)
                    pair_predictors[batch, 0], pair_predictors[batch, 1] = (
                        np.rint(log_odds * LOG_ODDS_SCALE).T,
                        gates.T,
                    )
                predictors[:, context] = pair_predictors.take(codes, axis=0).transpose(
                    1, 2, 0
                )
            for batch in steps(len(symbols), EVENTS_PER_SORT):
                pages += _build_example_pages(
                    predictors[..., batch], symbols[batch], fold_counts[batch]
                )
        return pa.table({"page": pa.array(pages, pa.binary())})

    return materialize(
        counts.map_events(predict_out_of_fold, "page binary", events), "bits"
    )


class _ExamplePage:
    """A deserialised page of training examples, scored with the given gate ``weights``.

    ``odds`` holds log-odds by context and bit, in steps of 1 / LOG_ODDS_SCALE, and ``mixed`` holds
    the mixed log-odds. ``places`` holds indices into the flattened weights, by context and run.
    ``starts`` holds the start offset of each run.
    """

    def __init__(self, packed: pa.BinaryScalar, weights: np.ndarray) -> None:
        bits, counts, gates, run_starts = (
            column[0].values.to_numpy() for column in deserialize_table(packed).columns
        )
        bits = bits.reshape(len(weights) + 1, -1)
        self.odds = bits[:-1].astype(float)
        self.prefixes = bits[-1]
        self.places = (
            gates.reshape(len(weights), -1)
            + NUM_GATES * np.arange(len(weights))[:, None]
        )
        self.starts = run_starts
        self.times = counts.astype(float)
        run_weights = (weights / LOG_ODDS_SCALE).take(self.places)
        run_lengths = np.diff(run_starts, append=len(counts))
        self.mixed = np.einsum(
            "cb,cb->b", run_weights.repeat(run_lengths, axis=1), self.odds
        )

    def derivatives(self, log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of the loss with respect to each bit's log-odds."""
        probs = _sigmoid(log_odds)
        return self.times * (probs - (self.prefixes & 1)), self.times * probs * (
            1 - probs
        )

    def by_run(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def _accumulate_gate_derivatives(page: _ExamplePage, total: np.ndarray) -> None:
    """Add the gate weights' Hessian (upper triangle) and gradient (last row) to ``total``."""
    gradients, curvatures = page.derivatives(page.mixed)
    for context, log_odds in enumerate(page.odds):
        np.add.at(
            total[-1],
            page.places[context],
            page.by_run(gradients * log_odds) / LOG_ODDS_SCALE,
        )
        row_offsets = page.places[context] * total.shape[1]
        weighted = log_odds * curvatures
        for columns, other_log_odds in zip(page.places[context:], page.odds[context:]):
            np.add.at(
                total.ravel(),
                row_offsets + columns,
                page.by_run(weighted * other_log_odds) / LOG_ODDS_SCALE**2,
            )


def _accumulate_map_derivatives(
    corrections: np.ndarray, page: _ExamplePage, total: np.ndarray
) -> None:
    """Add the loss's first and second derivatives with respect to ``corrections`` to ``total``."""
    levels = np.clip(page.mixed * LOG_ODDS_SCALE + 128.5, 0, 255).astype(np.int16)
    bins = ((page.prefixes >> 1) * NUM_BINS + levels // STEPS_PER_BIN).astype(np.intp)
    for sums, values in zip(
        total, page.derivatives(page.mixed + corrections.take(bins))
    ):
        sums += np.bincount(bins, values, len(sums))


def _fit_mixer(examples: DataFrame, num_contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit the gate weights, then the refinement map, using Newton's method.

    Spark sums the derivatives over all examples. L2 regularisation keeps parameters with little
    evidence close to their initial values.
    """

    def sum_derivatives(
        accumulate: Callable, weights: np.ndarray, *shape: int
    ) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for packed in batch["page"]:
                    accumulate(
                        _ExamplePage(packed, weights.reshape(num_contexts, NUM_GATES)),
                        total,
                    )
            indices = np.flatnonzero(total)
            yield pa.record_batch({"place": indices, "value": total.take(indices)})

        partial_sums = examples.mapInArrow(sum_partition, "place bigint, value double")
        indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
        total = np.zeros(shape)
        total.put(indices.to_numpy(), values.to_numpy())
        return total

    penalty = 10.0
    num_weights = num_contexts * NUM_GATES
    weights = initial_weights = np.full(num_weights, 1.2 / num_contexts)
    for _ in range(GATE_STEPS):
        total = sum_derivatives(
            _accumulate_gate_derivatives, weights, num_weights + 1, num_weights
        )
        hessian = total[:-1] + np.triu(total[:-1], 1).T + penalty * np.eye(num_weights)
        step = np.linalg.solve(
            hessian, total[-1] + penalty * (weights - initial_weights)
        )
        weights = weights - np.clip(step, -0.3, 0.3)

    corrections = np.zeros(256 * NUM_BINS)
    for _ in range(MAP_STEPS):
        gradients, curvatures = sum_derivatives(
            partial(_accumulate_map_derivatives, corrections),
            weights,
            2,
            256 * NUM_BINS,
        )
        corrections -= np.clip(
            (gradients + penalty * corrections) / (curvatures + penalty), -1, 1
        )
    return weights.reshape(num_contexts, NUM_GATES), corrections.reshape(256, NUM_BINS)


@dataclass(frozen=True)
class Coder:
    """The fixed-size part of the model, which computes code lengths.

    ``gate_weights[context, gate]`` scales the predictors' log-odds, ``corrections[earlier bits, bin]``
    is the refinement map, and ``rate`` is the online mixer's learning rate.
    """

    contexts: Contexts
    gate_weights: np.ndarray
    corrections: np.ndarray
    rate: float

    @cached_property
    def _outcomes(self) -> np.ndarray:
        """Lookup table of cost in bits and prediction error, by bit prefix and quantised log-odds.

        The two values are adjacent so that one lookup fetches both. Prefix 0 marks padding and has
        zero cost and error.
        """
        prefixes = np.arange(512)[:, None]
        levels = np.arange(256)
        log_odds = (levels - 128) / LOG_ODDS_SCALE + self.corrections[
            prefixes >> 1, levels // STEPS_PER_BIN
        ]
        costs = np.logaddexp(0, np.where(prefixes & 1, -log_odds, log_odds)) / np.log(2)
        errors = _sigmoid(log_odds) - (prefixes & 1)
        costs[0] = errors[0] = 0
        return np.column_stack([costs.ravel(), errors.ravel()]).astype(np.float32)

    def gated(self, context: int, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """Return the quantised, gate-weighted log-odds for a context's bit counts."""
        log_odds, gates = compute_bit_predictors(zeros, ones)
        weights = (self.gate_weights[context] * LOG_ODDS_SCALE).astype(np.float32)
        return np.clip(np.rint(weights.take(gates) * log_odds), -127, 127).astype(
            np.int8
        )

    def _inputs(
        self, blocks: TextBlocks, predictions: list[Predictions]
    ) -> tuple[np.ndarray, ...]:
        """Return the gated log-odds by event, context and bit, and the event index of each byte."""
        events = np.empty(blocks.symbols.shape, np.int32)
        longest_keys, symbols = self.contexts.events(blocks, events)
        # Pack each byte's eight int8 log-odds into one int64 so they are copied as a single value.
        inputs = np.empty((len(symbols), len(self.contexts)), np.int64)
        for context, keys in enumerate(self.contexts.keys(longest_keys)):
            (inputs[:, context],) = predictions[context].look_up(
                keys, symbols, self.gated
            )
        return inputs.view(np.int8), events

    def _code_blocks(
        self,
        blocks: TextBlocks,
        rows: np.ndarray,
        inputs: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's code length in bits and the gradient for that row's ``weights``."""
        symbols = (blocks.symbols.take(rows, axis=0).astype(np.int32) + 256).ravel()
        symbols *= blocks.is_coded.take(rows, axis=0).view(np.uint8).ravel()
        # Transposing the bytes and then casting them is faster than doing both in one step.
        inputs = (
            inputs.reshape(len(rows), BLOCK_BYTES, -1, 8)
            .swapaxes(1, 3)
            .copy()
            .astype(np.float32)
        )

        mixed = np.einsum("rpc,rpcb->rpb", weights, inputs)
        mixed += 128.5
        levels = (
            mixed.clip(0, 255, out=mixed).swapaxes(0, 1).astype(np.int32, order="C")
        )
        outcome_indices = symbols >> np.arange(7, -1, -1, dtype=np.int32)[:, None]
        outcome_indices <<= 8
        outcome_indices += levels.reshape(8, -1)
        outcomes = self._outcomes.take(outcome_indices.astype(np.intp), axis=0).reshape(
            8, -1, BLOCK_BYTES, 2
        )
        costs = outcomes[..., 0].sum(axis=2)
        errors = outcomes[..., 1].copy().swapaxes(0, 1)
        gradient = (inputs @ errors[..., None])[..., 0] / LOG_ODDS_SCALE
        return costs.T.copy().sum(axis=1), gradient

    def measure(self, texts: pa.Array, predictions: list[Predictions]) -> pa.Array:
        """Return each text's code length (``bits``) and number of coded bytes (``n_bytes``).

        Texts are processed together, one block at a time, but their results are independent. A
        null or empty text is coded as just the terminator byte.
        """
        blocks = TextBlocks(coded_texts(texts))
        bits = np.zeros(len(texts))
        inputs, events = self._inputs(blocks, predictions)
        weights = np.ones((len(texts), 8, len(self.contexts)), np.float32)
        for block_index in range(blocks.counts.max(initial=0)):
            active_texts = np.flatnonzero(blocks.counts > block_index)
            for start in range(0, len(active_texts), BLOCK_BATCH_SIZE):
                batch = active_texts[start : start + BLOCK_BATCH_SIZE]
                rows = blocks.firsts[batch] + block_index
                batch_inputs = inputs.take(events.take(rows, axis=0), axis=0)
                cost, gradient = self._code_blocks(
                    blocks, rows, batch_inputs, weights[batch]
                )
                bits[batch] += cost
                weights[batch] -= np.clip(self.rate * gradient, -0.1, 0.1)
        return struct_array(bits=bits, n_bytes=blocks.n_bytes)


@dataclass(frozen=True)
class ContextMixer:
    """A fitted model: the ``counts``, which grow with the corpus, and the ``coder`` that uses them."""

    counts: ContextCounts
    coder: Coder

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        contexts: Contexts = Contexts(),
        rate: float = 0.002,
        max_frequent: int = 1 << 19,
    ) -> ContextMixer:
        """Fit the model on the context counts of all ``docs``, treating null texts as empty.

        The gates and refinement map form a binary classifier, trained on every bit of every text.
        Each bit is predicted from the folds that contain neither the text nor its duplicates.
        ``max_frequent`` affects performance but not scores. If ``docs`` is empty, the model uses
        eight bits per byte.
        """
        spark = docs.sparkSession
        with settings(spark, LARGE_ROW_CONF):
            events = EventCounts.count(docs, text, contexts)
            counts = ContextCounts.of(events).holding(max_frequent)
            with scratch_scope(spark):
                weights, corrections = _fit_mixer(
                    _build_training_examples(counts, events), len(contexts)
                )
        return cls(counts, Coder(contexts, weights, corrections, rate))
