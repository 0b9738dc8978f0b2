"""Inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011).

All vectors are L2-normalised, so a bound on cosine similarity is also a bound on distance.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

CODEBOOK_SIZE = 256
SUBSPACE_WIDTH = 4
CODEBOOK_ROWS = 8192
NUM_TRIALS = 2000
LLOYD_STEPS = 8
DISTANCE_BATCH_SIZE = 1 << 18


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def sketch(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise each vector's direction to int8 and return it with its reconstruction error."""
    quantised = np.rint(
        127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
    ).astype(np.int8)
    return quantised, np.linalg.norm(normalize_rows(quantised) - vectors, axis=1)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of the ``k`` nearest centroids for each point, nearest first."""
    nearest = np.empty((len(points), k), np.int32)
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batch_size = max(1, DISTANCE_BATCH_SIZE // len(centroids))
    for start in range(0, len(points), batch_size):
        distance_scores = (
            half_squared_norms - points[start : start + batch_size] @ centroids.T
        )
        ranked = (
            distance_scores.argmin(axis=1)[:, None]
            if k == 1
            else distance_scores.argsort(axis=1)
        )
        nearest[start : start + batch_size] = ranked[:, :k]
    return nearest


def k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit at most ``k`` centroids using Lloyd's algorithm."""
    centroids = points[rng.permutation(len(points))[:k]]
    for _ in range(LLOYD_STEPS):
        assignments = find_nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def generate_pairs_at_cosine(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate worst-case matches: sampled vectors and synthetic ones at exactly ``cosine``."""
    vectors = sample[rng.integers(len(sample), size=NUM_TRIALS)]
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return vectors, normalize_rows(
        cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
    )


def estimate_num_probes(
    vectors: np.ndarray, neighbours: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    """Estimate the number of inverted lists to probe to reach ``recall`` on the given pairs.

    A pair is retrieved if either vector probes the other's list.
    """
    if not len(vectors):
        return 1
    vector_lists, neighbour_lists = (
        find_nearest_centroids(side, centroids, len(centroids))
        for side in (vectors, neighbours)
    )
    probe_ranks = np.minimum(
        (vector_lists == neighbour_lists[:, :1]).argmax(axis=1),
        (neighbour_lists == vector_lists[:, :1]).argmax(axis=1),
    )
    return int(np.quantile(probe_ranks, recall, method="higher")) + 1


def _split_subspaces(residuals: np.ndarray) -> np.ndarray:
    """Split residuals into a (subspace, row, column) array, zero-padding the last subspace."""
    padded = np.pad(residuals, ((0, 0), (0, -residuals.shape[1] % SUBSPACE_WIDTH)))
    subvectors = padded.reshape(
        len(padded), padded.shape[1] // SUBSPACE_WIDTH, SUBSPACE_WIDTH
    )
    return np.ascontiguousarray(subvectors.transpose(1, 0, 2))


@dataclass(frozen=True)
class ProductQuantiser:
    """An IVF-PQ model: coarse centroids, per-subspace codebooks and the probe count per vector."""

    centres: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, cosine: float, recall: float, seed: int
    ) -> ProductQuantiser:
        rng = np.random.default_rng(seed)
        centroids = k_means(sample, lists, rng)
        codebook_sample = sample[:CODEBOOK_ROWS]
        subspaces = _split_subspaces(
            codebook_sample
            - centroids[find_nearest_centroids(codebook_sample, centroids)[:, 0]]
        )
        codebooks = np.array(
            [k_means(subvectors, CODEBOOK_SIZE, rng) for subvectors in subspaces]
        )
        return cls(centroids, codebooks, 1).reaching(
            *generate_pairs_at_cosine(sample, cosine, rng), recall
        )

    def reaching(
        self, vectors: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> ProductQuantiser:
        """Return a copy, with more probes if needed to reach ``recall`` on the given pairs."""
        required_probes = estimate_num_probes(vectors, neighbours, self.centres, recall)
        return replace(self, probes=max(self.probes, required_probes))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (its own first), codes and reconstruction error."""
        probe_lists = find_nearest_centroids(vectors, self.centres, self.probes)
        subspaces = _split_subspaces(vectors - self.centres[probe_lists[:, 0]])
        codes = np.array(
            [find_nearest_centroids(*pair) for pair in zip(subspaces, self.codebooks)]
        )
        errors = subspaces - np.take_along_axis(self.codebooks, codes, axis=1)
        return (
            probe_lists,
            codes[:, :, 0].T.astype(np.uint8),
            np.sqrt((errors**2).sum(axis=(0, 2))),
        )

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's codes to unquantised queries by table lookup."""
        residuals = queries - self.centres[list_id]
        distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ subvectors.T
            distances += lookup_table.take(code, axis=0)
        return distances
