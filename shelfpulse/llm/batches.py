"""Helpers for processing Arrow batches and NumPy arrays in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# 2**64 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``max_weight``. An oversized element gets its own slice."""
    cum_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cum_weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_weights,
                    cum_weights[start] - weights[start] + max_weight,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches so that each has at most ``max_bytes`` in ``column``. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def to_span_array(spans: Iterable[list[tuple[int, int]]]) -> pa.Array:
    """Convert lists of spans to an Arrow array of Spark type ``array<struct<start: long, stop: long>>``."""
    return pa.array(
        spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    )


def spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    has_parent = nodes != nodes[roots]
    return nodes[has_parent], nodes[roots][has_parent]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function whose high output bits depend on all input bits."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    return values
