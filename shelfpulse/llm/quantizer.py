"""Product quantisation with an inverted file index (IVF-PQ), for fixed-radius search over unit vectors.

Each vector is assigned to the inverted list of its nearest centroid. Its residual is split into subvectors, each
encoded as the nearest of 256 codewords. See Jégou et al., "Product Quantization for Nearest Neighbor Search" (2011).
The reconstruction error is kept with each code, so filtering by lookup-table distance never drops a true match.

If two matching vectors are in different lists, the boundary between those lists separates them, and one of them lies
within half their distance of it. Each vector therefore probes every list whose boundary is within a *margin* of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfpulse.llm.vectors import normalize_rows

SUBSPACE_WIDTH = 8
CODEWORDS = 256
SAMPLE_PER_LIST = 32
CALIBRATION_PAIRS = 4096

_KMEANS_ITERATIONS = 8
_MAX_CELLS_PER_CHUNK = 1 << 20
# Tolerance for float32 rounding error. Single precision is only used for candidate selection.
_EPSILON = 1e-4


def split_into_chunks(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    """Split ``rows`` into chunks small enough to compare with ``n_columns`` other vectors at once."""
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // max(n_columns, 1))
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    padded = np.pad(
        vectors.astype(np.float32), ((0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH))
    )
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    return np.concatenate(
        [
            (chunk @ centres.T - half_sq_norms).argmax(axis=1)
            for chunk in split_into_chunks(points, len(centres))
        ]
    )


def _update_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Centroids of empty clusters are left unchanged."""
    labels = _nearest_centroids(points, centres)
    sizes = np.bincount(labels, minlength=len(centres))[:, None]
    sums = np.column_stack(
        [np.bincount(labels, column, len(centres)) for column in points.T]
    )
    return np.where(sizes > 0, sums / np.maximum(sizes, 1), centres).astype(np.float32)


def _deduplicate_vectors(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Drop vectors whose cosine similarity to any earlier vector is at least ``threshold``."""
    first_match = np.concatenate(
        [
            (chunk @ unit_vectors.T >= threshold).argmax(axis=1)
            for chunk in split_into_chunks(unit_vectors, len(unit_vectors))
        ]
    )
    return unit_vectors[first_match == np.arange(len(unit_vectors))]


def _boundary_distances(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, each vector's list id and its distance to that list's boundary with every list."""
    for chunk in split_into_chunks(unit_vectors.astype(np.float32), len(centroids)):
        cosines = chunk @ centroids.T
        list_ids = cosines.argmax(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[list_ids] @ centroids.T, _EPSILON)
        )
        yield list_ids, (
            cosines.max(axis=1, keepdims=True) - cosines
        ) / centroid_distances


def _calibrate_margin(
    sample: np.ndarray, centroids: np.ndarray, min_cosine: float, recall: float
) -> float:
    """Return the probe margin that achieves ``recall`` on synthetic pairs at the maximum match distance.

    Each pair extends from one sample vector toward another. If there are too few pairs for an estimate, as is
    always the case for a recall of 1, return the margin that guarantees full recall.
    """
    others = np.roll(sample, 1, axis=0)
    directions, norms = normalize_rows(
        others - (others * sample).sum(axis=1, keepdims=True) * sample
    )
    starts = sample[norms > _EPSILON]
    directions = directions[norms > _EPSILON]
    if len(starts) * (1 - recall) < 1:
        return math.sqrt(2 - 2 * min_cosine) / 2
    ends = min_cosine * starts + math.sqrt(1 - min_cosine**2) * directions
    required_margins = []
    chunk_pairs = zip(
        _boundary_distances(starts, centroids),
        _boundary_distances(ends, centroids),
        strict=True,
    )
    for (start_list_ids, start_distances), (end_list_ids, end_distances) in chunk_pairs:
        pair_ids = np.arange(len(start_list_ids))
        required_margins.append(
            np.minimum(
                start_distances[pair_ids, end_list_ids],
                end_distances[pair_ids, start_list_ids],
            )
        )
    return float(np.quantile(np.concatenate(required_margins), recall, method="higher"))


class Quantizer(NamedTuple):
    centroids: np.ndarray
    codebooks: np.ndarray
    min_cosine: float
    margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, min_cosine: float, recall: float
    ) -> Quantizer:
        """Train on shuffled unit vectors. If there are enough, the last ones are held out to calibrate the margin.

        No two centroids are close enough to match, so a large cluster of near-duplicates gets one list centred on it.
        The calibration sample is also deduplicated; otherwise many pairs would point directly at that centroid.
        """
        train = sample[: SAMPLE_PER_LIST * n_lists].astype(np.float32)
        dedup_threshold = min(min_cosine, 0.99)
        centroids = _deduplicate_vectors(train[: 2 * n_lists], dedup_threshold)[
            :n_lists
        ]
        for _ in range(_KMEANS_ITERATIONS):
            directions, norms = normalize_rows(_update_centroids(train, centroids))
            centroids = _deduplicate_vectors(
                np.where(norms[:, None] > 0, directions, centroids), dedup_threshold
            )
        subvectors = _split_subspaces(
            train - centroids[_nearest_centroids(train, centroids)]
        )[:, : SAMPLE_PER_LIST * CODEWORDS]
        codebooks = subvectors[:, :CODEWORDS]
        for _ in range(_KMEANS_ITERATIONS):
            codebooks = np.stack(list(map(_update_centroids, subvectors, codebooks)))
        calibration_sample = _deduplicate_vectors(
            sample[-CALIBRATION_PAIRS:], dedup_threshold
        )
        return cls(
            centroids,
            codebooks,
            min_cosine,
            _calibrate_margin(calibration_sample, centroids, min_cosine, recall),
        )

    def assign(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each vector's list id and the ids of all lists it probes, including its own."""
        list_ids, probes = [], []
        for chunk_list_ids, distances in _boundary_distances(
            unit_vectors, self.centroids
        ):
            list_ids.append(chunk_list_ids)
            probes.extend(map(np.flatnonzero, distances <= self.margin + _EPSILON))
        return np.concatenate(list_ids), probes

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's code (one byte per subspace) and its reconstruction error."""
        subvectors = _split_subspaces(unit_vectors - self.centroids[list_ids])
        codes = np.stack(list(map(_nearest_centroids, subvectors, self.codebooks)))
        errors = subvectors - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def is_central(self, unit_vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return whether each vector is within half the maximum match angle of its centroid.

        Any two such vectors in the same list are guaranteed to match.
        """
        unit_centroids, _ = normalize_rows(self.centroids[list_ids].astype(np.float64))
        return (unit_vectors * unit_centroids).sum(axis=1) >= math.sqrt(
            (1 + self.min_cosine) / 2
        ) + 1e-9

    def candidates(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return a mask of possible matches, with a row per encoded vector in ``list_id`` and a column per raw query."""
        residuals = (queries - self.centroids[list_id]).astype(np.float32)
        sq_distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for codebook, subvectors, code in zip(
            self.codebooks, _split_subspaces(residuals), codes.T, strict=True
        ):
            lookup_table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ subvectors.T
            sq_distances += lookup_table.take(code, axis=0)
        return (
            sq_distances
            <= (math.sqrt(2 - 2 * self.min_cosine) + errors[:, None]) ** 2 + _EPSILON
        )
