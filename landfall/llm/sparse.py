"""Sparse feature hashing and multinomial logistic regression."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.texts import (
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    find_runs,
    struct_array,
)

# A feature index and a row index within one batch fit together in 32 bits.
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

# 2**32 divided by the golden ratio, made odd.
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

SPARSE_ROW_TYPE = "struct<features: array<int>, values: array<float>>"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix stored as row-major ``features`` and ``values`` with per-row ``lengths``."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def counted(
        cls, batches: Iterable[tuple[np.ndarray, np.ndarray]], num_rows: int
    ) -> SparseRows:
        """Count features per row from batches of 32-bit row indices and 32-bit hashes."""
        keys = [
            row_ids << FEATURE_BITS | hashes >> (32 - FEATURE_BITS)
            for row_ids, hashes in batches
        ]
        keys = np.sort(np.concatenate(keys))
        run_starts, counts = find_runs(keys)
        keys = keys[run_starts]
        lengths = np.bincount(keys >> FEATURE_BITS, minlength=num_rows)
        return cls(
            (keys % NUM_FEATURES).astype(np.int32), counts.astype(np.float32), lengths
        )

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> SparseRows:
        features, values = rows.flatten()
        arrays = (
            pc.list_flatten(features),
            pc.list_flatten(values),
            pc.list_value_length(features),
        )
        return cls(*(array.to_numpy() for array in arrays))

    def to_arrow(self) -> pa.StructArray:
        return struct_array(
            features=list_array(self.features.astype(np.int32), self.lengths),
            values=list_array(self.values.astype(np.float32), self.lengths),
        )

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` by row, given one scalar or vector per stored feature."""
        totals = np.zeros((len(self.lengths), *entries.shape[1:]))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            entries, lengths_to_offsets(self.lengths)[:-1][non_empty]
        )
        return totals

    def with_unit_length(self, values: np.ndarray) -> SparseRows:
        """Return a copy with the given positive ``values``, L2-normalised per row."""
        norms = np.sqrt(self.totals(values * values)).astype(np.float32)
        return replace(self, values=values / np.repeat(norms, self.lengths))


def hash_ngrams(
    symbols: np.ndarray, lengths: np.ndarray, max_n: int
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for all n-grams of 1 to ``max_n`` symbols within each row."""
    row_ids = lengths_to_run_ids(lengths)
    hashes = np.ones(len(symbols), np.uint32)
    for offset in range(max_n):
        last_symbols = symbols[offset:]
        hashes = hashes[: len(last_symbols)]
        hashes = ((hashes ^ hashes >> 15) + last_symbols) * GOLDEN_RATIO_32
        same_row = row_ids[: len(last_symbols)] == row_ids[offset:]
        yield row_ids[offset:][same_row], hashes[same_row]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LinearModel:
    """A sparse linear model. ``rows`` maps each feature to its ``weights`` row (0 if inactive)."""

    rows: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def logits(self, examples: SparseRows) -> np.ndarray:
        weights = self.weights.take(self.rows.take(examples.features), axis=0)
        return examples.totals(weights * examples.values[:, None]) + self.intercepts


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with an elastic-net penalty (McMahan et al., 2013).

    ``alpha`` and ``beta`` control the per-coordinate learning rate. Training runs for ``epochs``
    passes, or more on a small dataset if needed to reach ``min_updates``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    min_updates: int = 2000
    seed: int = 0

    def _weights(self, grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        thresholded = np.clip(grad_sum, -self.l1, self.l1) - grad_sum
        return thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)

    def fit(
        self, examples: SparseRows, targets: np.ndarray, train_indices: Sequence[int]
    ) -> LinearModel:
        """Fit on the rows in ``train_indices``. ``targets`` holds per-row class probabilities."""
        seen_features = np.flatnonzero(
            np.bincount(examples.features, minlength=NUM_FEATURES)
        )
        feature_to_index = np.zeros(NUM_FEATURES, np.int32)
        feature_to_index[seen_features] = np.arange(len(seen_features))
        # Per feature and class: the adjusted gradient sum and the L2 norm of past gradients.
        # The last row is the intercept.
        grad_sums, grad_norms = np.zeros(
            (2, len(seen_features) + 1, targets.shape[1]), np.float32
        )

        offsets = lengths_to_offsets(examples.lengths)
        rng = np.random.default_rng(self.seed)
        for _ in range(
            max(self.epochs, math.ceil(self.min_updates / max(len(train_indices), 1)))
        ):
            for row in rng.permutation(train_indices):
                row_slice = slice(offsets[row], offsets[row + 1])
                indices = np.append(
                    feature_to_index[examples.features[row_slice]], len(seen_features)
                )
                values = np.append(examples.values[row_slice], np.float32(1))
                grad_sum = grad_sums.take(indices, axis=0)
                grad_norm = grad_norms.take(indices, axis=0)
                weights = self._weights(grad_sum, grad_norm)
                errors = softmax(values @ weights) - targets[row]
                gradient = np.outer(values, errors.astype(np.float32))
                grad_norms[indices] = new_norm = np.sqrt(
                    grad_norm * grad_norm + gradient * gradient
                )
                grad_sums[indices] = (
                    grad_sum + gradient - (new_norm - grad_norm) / self.alpha * weights
                )

        weights = self._weights(grad_sums, grad_norms)
        active = np.flatnonzero(weights[:-1].any(axis=1))
        feature_to_row = np.zeros(NUM_FEATURES, np.int32)
        feature_to_row[seen_features[active]] = np.arange(1, len(active) + 1)
        return LinearModel(
            feature_to_row, np.vstack([0 * weights[-1], weights[active]]), weights[-1]
        )
