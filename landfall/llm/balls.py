"""Cover dense clusters of unit vectors with balls in which every pair of vectors is similar.

Angular distance obeys the triangle inequality. Vectors within half the threshold angle of a centre
are therefore pairwise similar, and their pairs can be counted without comparing them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from landfall.llm.quantiser import NUM_TRIALS, find_nearest_centroids

MAX_BALLS = 1024
MIN_BALL_SIZE = 16
SEED_BATCH_SIZE = 64
# Exceeds the double-precision rounding error of a cosine similarity.
MARGIN = 1e-9


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@dataclass(frozen=True)
class BallCover:
    """Balls whose members have a cosine similarity of at least ``rim`` to their centre."""

    centres: np.ndarray
    rim: float

    @classmethod
    def fit(cls, sample: np.ndarray, cosine: float) -> BallCover:
        """Find balls containing at least ``MIN_BALL_SIZE`` vectors of a shuffled ``sample``.

        The first ``MAX_BALLS`` vectors are used as seeds. Missing a cluster only costs extra
        comparisons, and larger clusters are less likely to be missed.
        """
        sample = _l2_normalize(sample)
        ball_threshold = math.sqrt((1 + cosine) / 2) + MARGIN
        centres = []
        is_unassigned = np.ones(len(sample), bool)
        for start in range(0, min(MAX_BALLS, len(sample)), SEED_BATCH_SIZE):
            neighbour_masks = (
                sample[start : start + SEED_BATCH_SIZE] @ sample.T >= cosine
            )
            for is_neighbour in neighbour_masks:
                neighbours = np.flatnonzero(is_neighbour & is_unassigned)
                if len(neighbours) < MIN_BALL_SIZE:
                    continue
                centre = _l2_normalize(sample[neighbours].mean(axis=0))
                is_member = is_unassigned & (sample @ centre >= ball_threshold)
                if is_member.sum() >= MIN_BALL_SIZE:
                    centres.append(centre)
                    is_unassigned &= ~is_member
        return cls(np.reshape(centres, (-1, sample.shape[1])), ball_threshold)

    def holding(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to at most one ball and return the ball ids, with -1 for no ball."""
        if not len(self.centres):
            return np.full(len(vectors), -1, np.int32)
        vectors = _l2_normalize(vectors)
        nearest = find_nearest_centroids(vectors, self.centres)[:, 0]
        return np.where(
            (vectors * self.centres[nearest]).sum(axis=1) >= self.rim, nearest, -1
        )

    def other_links(
        self, sample: np.ndarray, cosine: float, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample up to ``NUM_TRIALS`` similar pairs not sharing a ball, as (left, right) arrays."""
        sample, ball_ids, pairs = _l2_normalize(sample), self.holding(sample), []
        for seeds in rng.integers(
            len(sample), size=(NUM_TRIALS // SEED_BATCH_SIZE, SEED_BATCH_SIZE)
        ):
            for seed, is_neighbour in zip(seeds, sample[seeds] @ sample.T >= cosine):
                is_neighbour[
                    ball_ids == ball_ids[seed] if ball_ids[seed] >= 0 else seed
                ] = False
                if is_neighbour.any():
                    pairs.append((seed, rng.choice(np.flatnonzero(is_neighbour))))
        left, right = np.array(pairs, int).reshape(-1, 2).T
        return sample[left], sample[right]

    def thinned(self, sample: np.ndarray) -> np.ndarray:
        """Return the sample with each ball's vectors replaced by its centre."""
        return np.vstack([self.centres, sample[self.holding(sample) < 0]])
