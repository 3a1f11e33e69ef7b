"""Find duplicate substrings within a text shard using the Burrows-Wheeler transform (BWT).

Longest common prefixes (LCP) of adjacent suffixes are computed in order of length, by breadth-first backward extension
of suffix array intervals. See Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013). The search stops at the requested length, so its cost does not
depend on how long the duplicates are. The text is treated as cyclic, so no sentinel is needed.
"""

from __future__ import annotations

import numpy as np

from shelfpulse.llm.batches import concat_ranges


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 32-bit keys and their original indices. Sorting packed pairs is much faster than argsort."""
    packed = keys.astype(np.uint64) << 32
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed >> 32).astype(np.uint32), (packed & 0xFFFFFFFF).view(np.int64)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling, sorted on at least the first ``depth`` bytes."""
    size = len(text)
    first_keys, order = _sort_with_indices(
        np.ndarray(size, ">u4", np.resize(text, size + 3), strides=(1,))
    )
    is_new_rank = first_keys[1:] != first_keys[:-1]
    ranks = np.zeros(size, np.uint32)
    rank_by_position = np.empty(size, np.uint32)
    prefix_length = 4
    while prefix_length < depth:
        np.cumsum(is_new_rank, out=ranks[1:])
        rank_by_position[order] = ranks
        # The doubled prefixes are already sorted by their second half, so a stable sort on the first half is enough.
        shifted = order - prefix_length % size
        first_keys, permutation = _sort_with_indices(rank_by_position[shifted])
        second_keys = ranks[permutation]
        order = shifted[permutation]
        order[order < 0] += size
        is_new_rank = (first_keys[1:] != first_keys[:-1]) | (
            second_keys[1:] != second_keys[:-1]
        )
        prefix_length *= 2
    return order


def lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each suffix array row with the previous row, capped at ``max_length`` bytes."""
    size = len(bwt)
    symbols, rows_by_symbol = _sort_with_indices(bwt)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[rows_by_symbol] = np.arange(size)
    same_symbol = symbols[1:] == symbols[:-1]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[rows_by_symbol[1:][same_symbol]] = rows_by_symbol[:-1][same_symbol]
    next_occurrence[rows_by_symbol[:-1][same_symbol]] = rows_by_symbol[1:][same_symbol]

    lcp = np.full(size + 1, max_length, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    stops = np.array([size], np.int32)
    for length in range(max_length):
        # Extend each interval by every symbol in it. LF-mapping the symbol's first and last rows gives the new bounds.
        widths = stops - starts
        rows = concat_ranges(starts, widths)
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        stops = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(stops, widths)]])
            + 1
        )
        # Prune intervals whose end already has an LCP value, since extending them cannot reach an unset entry.
        is_unset = lcp[stops] == max_length
        starts, stops = starts[is_unset], stops[is_unset]
        lcp[stops] = length
        if not len(stops):
            break
    return lcp[:-1]


def find_repeated_windows(
    text: np.ndarray, is_window_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions in ``is_window_start`` whose ``length``-byte window duplicates an earlier one."""
    order = suffix_array(text, length)
    group_starts = np.flatnonzero(lcp_array(text[order - 1], length) < length)
    first_occurrences = np.minimum.reduceat(
        np.where(is_window_start[order], order, len(text)), group_starts
    )
    is_duplicate = np.empty(len(text), bool)
    is_duplicate[order] = order > np.repeat(
        first_occurrences, np.diff(group_starts, append=len(text))
    )
    return is_duplicate & is_window_start
