"""Hash indexes for exact lookups in the bounded lists that a task holds in memory.

Arrow rebuilds its hash table on every lookup. These indexes are built once and reused across all of
a task's batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.texts import GOLDEN_RATIO_64, hash_uint64, steps

SHORT_WORD_BYTES = 16

# Masks that select the lowest 0 to 8 bytes.
LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64).view(np.int64)


class KeyIndex:
    """A hash index of distinct items, each made up of one or more 64-bit keys and an 8-bit tag.

    Each slot stores one item, and colliding items go into a nested overflow index. The same keys map
    to a different slot for each tag, so within a slot it is enough to compare keys.
    """

    def __init__(
        self, keys: Sequence[np.ndarray], tags: np.ndarray, depth: int = 1
    ) -> None:
        self.size = len(tags)
        self.factor = np.uint64(pow(int(GOLDEN_RATIO_64), depth, 2**64))
        self.bits = max(self.size.bit_length() + 2, 16)
        self.keys = [np.append(key, 0) for key in keys]
        self.places = np.full(1 << self.bits, self.size, np.int32)

        slots = self._slots(keys, tags)
        positions = np.arange(self.size, dtype=np.int32)
        self.places[slots] = positions
        stored_positions = self.places.take(slots)
        overflow = np.flatnonzero(stored_positions != positions)
        self.has_rivals = np.zeros(self.size + 1, bool)
        self.has_rivals[stored_positions.take(overflow)] = True
        self.losers = np.append(overflow, self.size)
        self.rest = None
        if len(overflow):
            self.rest = KeyIndex(
                [key.take(overflow) for key in keys], tags.take(overflow), depth + 1
            )

    def _slots(self, keys: Sequence[np.ndarray], tags: np.ndarray) -> np.ndarray:
        hashes = keys[0].view(np.uint64) * self.factor
        for key in keys[1:]:
            hashes = (hash_uint64(hashes) + key.view(np.uint64)) * self.factor
        hashes >>= np.uint64(64 - self.bits)
        return hashes.view(np.int64) ^ tags

    def find(self, keys: Sequence[np.ndarray], tags: np.ndarray) -> np.ndarray:
        """Return the position of each item, or ``size`` if it is not found."""
        positions = np.empty(len(tags), np.intp)
        is_unresolved = np.zeros(len(tags), bool)
        for batch in steps(len(tags)):
            query_keys = [key[batch] for key in keys]
            candidates = self.places.take(self._slots(query_keys, tags[batch])).astype(
                np.intp
            )
            is_mismatch = np.zeros(len(candidates), bool)
            for stored_key, key in zip(self.keys, query_keys):
                is_mismatch |= stored_key.take(candidates) != key
            misses = np.flatnonzero(is_mismatch)
            is_unresolved[batch][misses] = self.has_rivals.take(candidates.take(misses))
            candidates[misses] = self.size
            positions[batch] = candidates
        if len(unresolved := np.flatnonzero(is_unresolved)):
            overflow_positions = self.rest.find(
                [key.take(unresolved) for key in keys], tags.take(unresolved)
            )
            positions[unresolved] = self.losers.take(overflow_positions)
        return positions


def _encode_word_keys(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each word's first sixteen bytes as two 64-bit keys, along with its length in bytes."""
    lengths = pc.binary_length(words).to_numpy().astype(np.intp)
    data = pa.concat_arrays(
        [words, pa.array([" " * SHORT_WORD_BYTES], words.type)]
    ).buffers()[2]
    windows = np.ndarray(lengths.sum() + 1, f"V{SHORT_WORD_BYTES}", data, strides=1)
    heads, tails = windows[np.cumsum(lengths) - lengths].view("<i8").reshape(-1, 2).T
    masks = LOW_BYTE_MASKS.take(lengths.clip(0, 8)), LOW_BYTE_MASKS.take(
        (lengths - 8).clip(0, 8)
    )
    return [heads & masks[0], tails & masks[1]], lengths


class WordIndex:
    """An index from distinct ``words`` to their positions, built lazily on first lookup."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words

    @cached_property
    def _parts(self) -> tuple[KeyIndex, np.ndarray, np.ndarray]:
        """A hash index of the short words, their positions, and the positions of the long words."""
        keys, lengths = _encode_word_keys(self.words)
        short_positions = np.flatnonzero(lengths <= SHORT_WORD_BYTES)
        index = KeyIndex(
            [key.take(short_positions) for key in keys], lengths.take(short_positions)
        )
        return (
            index,
            np.append(short_positions, len(self.words)),
            np.flatnonzero(lengths > SHORT_WORD_BYTES),
        )

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the position of each word, or ``len(self.words)`` if it is not found."""
        index, short_positions, long_positions = self._parts
        positions = np.empty(len(words), np.intp)
        for batch in steps(len(words)):
            keys, lengths = _encode_word_keys(words[batch])
            positions[batch] = short_positions.take(
                index.find(keys, np.minimum(lengths, 255))
            )
        long_queries = np.flatnonzero(
            pc.binary_length(words).to_numpy() > SHORT_WORD_BYTES
        )
        matches = pc.index_in(
            words.take(long_queries), self.words.take(long_positions)
        ).fill_null(len(long_positions))
        positions[long_queries] = np.append(long_positions, len(self.words)).take(
            matches.to_numpy()
        )
        return positions
