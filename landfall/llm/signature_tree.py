"""A token bitmap tree for a similarity self-join of one tile of sets, by dual-tree traversal.

Each token shared by at least two sets in the tile is assigned its own bit. A node stores the
bitwise OR of its descendants' bitmaps and their minimum and maximum set sizes. These bound the
overlap, and hence the similarity, of any two sets under two nodes. The bound is exact at leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FANOUT = 4
WORD_BATCH_SIZE = 1 << 17


def build_shared_bitmaps(sets: pa.ListArray) -> np.ndarray:
    """Build a bitmap of 64-bit words per set, with one bit per value found in multiple sets."""
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    word_indices = (
        pc.list_parent_indices(sets).to_numpy()[shared_mask] * bitmaps.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitmaps.reshape(-1),
        word_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps


@dataclass(frozen=True)
class Level:
    """A tree level, holding the token union, tag intersection and set size range of each node."""

    tokens: np.ndarray
    tags: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.smallest)

    def parents(self) -> Level:
        group_starts = np.arange(0, len(self), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.tokens, group_starts),
            np.bitwise_and.reduceat(self.tags, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )

    def promising(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the node pairs under which two sets with no common tag could reach ``threshold``."""
        tags_disjoint = ~(self.tags[left] & self.tags[right]).any(axis=1)
        left = left[tags_disjoint]
        right = right[tags_disjoint]
        num_shared = np.bitwise_count(self.tokens[left] & self.tokens[right]).sum(
            1, dtype=np.int64
        )
        max_overlap = np.minimum(
            num_shared, np.minimum(self.largest[left], self.largest[right])
        )
        size_sums = np.maximum(self.smallest[left], max_overlap) + np.maximum(
            self.smallest[right], max_overlap
        )
        is_candidate = (
            max_overlap * threshold.denominator
            >= (size_sums - max_overlap) * threshold.numerator
        )
        return left[is_candidate], right[is_candidate]


class SignatureTree:
    """A signature tree over non-empty ``sets``. Sets that share a tag are never paired."""

    def __init__(self, sets: pa.ListArray, tags: pa.ListArray) -> None:
        sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        token_bitmaps = build_shared_bitmaps(sets)
        tag_bitmaps = build_shared_bitmaps(tags)
        # Each set is a sorted list of hashes, so similar sets usually share their first token.
        self.order = np.lexsort(
            (sizes, pc.list_element(sets, 0).to_numpy(), *tag_bitmaps.T)
        )
        self.levels = [
            Level(
                *(
                    array[self.order]
                    for array in (token_bitmaps, tag_bitmaps, sizes, sizes)
                )
            )
        ]
        while len(self.levels[-1]) > FANOUT:
            self.levels.append(self.levels[-1].parents())

    def similar_pairs(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all pairs with Jaccard similarity >= ``threshold``, in batches."""
        root = np.zeros(1, np.int64)
        for left, right in self._descend(len(self.levels) - 1, root, root, threshold):
            yield self.order[left], self.order[right]

    def _descend(
        self,
        level_index: int,
        left_parents: np.ndarray,
        right_parents: np.ndarray,
        threshold: Fraction,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the parent pairs' children at ``level_index``, depth-first and in batches."""
        level = self.levels[level_index]
        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        batch_size = max(1, WORD_BATCH_SIZE // (FANOUT**2 * level.tokens.shape[1]))
        for start in range(0, len(left_parents), batch_size):
            left = (
                left_parents[start : start + batch_size, None] * FANOUT + left_child
            ).ravel()
            right = (
                right_parents[start : start + batch_size, None] * FANOUT + right_child
            ).ravel()
            is_valid = (left <= right if level_index else left < right) & (
                right < len(level)
            )
            left, right = level.promising(left[is_valid], right[is_valid], threshold)
            if level_index:
                yield from self._descend(level_index - 1, left, right, threshold)
            else:
                yield left, right
