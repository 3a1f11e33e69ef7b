"""Binary quantization of rotated vectors, with bounds on their inner products.

A unit vector ``x`` is rotated, and the signs of its components form its code ``c``, also scaled to unit length. With
the *alignment* ``a = <c, x>``, ``x = a c + r``, where the residual ``r`` is orthogonal to ``c`` and has norm
``sqrt(1 - a^2)``. By Cauchy-Schwarz, ``<q, x>`` is within ``sqrt(1 - a^2) sqrt(|q|^2 - <q, c>^2)`` of ``a <q, c>``.

The encoding follows Gao and Long, "RaBitQ" (SIGMOD 2024), as does quantizing the query to a few bit planes, which
reduces ``<q, c>`` to popcounts. The paper's error bound is tighter but probabilistic; the one used here always holds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfpulse.llm.batches import mix64
from shelfpulse.llm.vectors import normalize_rows

QUERY_BITS = 4

_ROTATION_ROUNDS = 3
# Well above the worst-case floating-point error in the cosine, including that from square roots near zero.
_BOUND_TOLERANCE = 1e-5


class BinaryCodes(NamedTuple):
    """Each vector's sign ``bits`` packed into 64-bit words, its ``alignment`` with that code, and its ``norm``."""

    bits: np.ndarray
    alignment: np.ndarray
    norm: np.ndarray


def rotate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalize vectors, pad them to a power of two and apply a fixed rotation. Also return the original norms.

    Uses sign flips and Walsh-Hadamard transforms instead of a random matrix, so there is nothing to broadcast.
    """
    rows, norms = normalize_rows(vectors)
    log2_dim = max(6, (rows.shape[1] - 1).bit_length())
    rows = np.pad(rows, ((0, 0), (0, (1 << log2_dim) - rows.shape[1])))
    sign_flips = mix64(
        np.arange(_ROTATION_ROUNDS << log2_dim, dtype=np.uint64)
    ) >> np.uint64(63)
    for flip_mask in sign_flips.reshape(_ROTATION_ROUNDS, -1):
        rows = rows * np.where(flip_mask, -1, 1) / np.sqrt(1 << log2_dim)
        for _ in range(log2_dim):
            rows = np.hstack(
                [rows[:, ::2] + rows[:, 1::2], rows[:, ::2] - rows[:, 1::2]]
            )
    return rows, norms


def _words(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view("<u8")


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.int32)


def encode(vectors: np.ndarray) -> BinaryCodes:
    directions, norms = rotate(vectors)
    return BinaryCodes(
        _words(directions > 0),
        np.abs(directions).sum(axis=1) / np.sqrt(directions.shape[1]),
        norms,
    )


def score_intervals(
    direction: np.ndarray, norm: float, codes: BinaryCodes
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each encoded vector's inner product with a query from :func:`rotate`."""
    offset = direction.min()
    scale = (direction.max() - offset) / ((1 << QUERY_BITS) - 1) or 1.0
    levels = np.rint((direction - offset) / scale).astype(np.uint8)
    dequantized = offset + scale * levels
    level_sums = sum(
        _popcount(codes.bits & _words(levels >> plane & 1)) << plane
        for plane in range(QUERY_BITS)
    )
    code_dot = (
        2 * (offset * _popcount(codes.bits) + scale * level_sums) - dequantized.sum()
    ) / np.sqrt(len(direction))

    residual_bound = np.sqrt(
        np.abs((1 - codes.alignment**2) * (dequantized @ dequantized - code_dot**2))
    )
    estimate = codes.alignment * code_dot
    error_bound = (
        residual_bound + np.linalg.norm(direction - dequantized) + _BOUND_TOLERANCE
    )
    return (estimate - error_bound) * (norm * codes.norm), (estimate + error_bound) * (
        norm * codes.norm
    )
