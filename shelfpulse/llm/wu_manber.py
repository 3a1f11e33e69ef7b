"""Word-level Wu-Manber multi-pattern search (1994) over one batch of texts.

A cursor points to the last word of a potential match and hashes the block of words that ends there. The shift table
gives how far it can advance without skipping a match. When the shift is zero, the block's bucket holds the patterns
that end in that block; those with a matching prefix hash are compared byte by byte. The scan is vectorized over many
cursors, each covering its own segment of text.

The shift table is part of a :class:`Prefilter`, which has a configurable size and is shared by all patterns. The
buckets grow with the number of patterns, and can be sharded or stored in a table that candidates are joined to.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from shelfpulse.llm.batches import sliding_uint64_view, concat_ranges, run_starts, mix64

BLOCK_WORDS = 3

_SEGMENT_WORDS = 256
_MAX_SHIFT = 8
_LOWEST_BIT = np.array(
    [(byte & -byte).bit_length() - 1 if byte else _MAX_SHIFT for byte in range(256)],
    np.uint8,
)
_PADDING = b"\0" * 7 + b" "
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


class Words(NamedTuple):
    """Concatenated, normalized words of several texts. Word ``i`` lies between ``spaces[i]`` and ``spaces[i + 1]``."""

    data: bytes
    spaces: np.ndarray
    text_starts: np.ndarray


class Patterns(NamedTuple):
    """Hash buckets for a shard of items, numbered from ``first_item`` and starting at ``item_offsets`` in ``data``.

    Each width has sorted ``keys``, one per distinct pattern. The byte offsets of pattern ``i``, one per item that
    contains it, are ``places[edges[i] : edges[i + 1]]``.
    """

    data: bytes
    first_item: int
    item_offsets: np.ndarray
    keys_edges_places: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def split_words(texts: Sequence[bytes]) -> Words:
    normalized = [
        b" ".join([*text.translate(_NORMALIZATION_TABLE).split(), b""])
        for text in texts
    ]
    data = b"".join([_PADDING, *normalized])
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    return Words(
        data,
        spaces,
        np.searchsorted(spaces, np.cumsum([len(_PADDING) - 1, *map(len, normalized)])),
    )


def text_index_at(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.text_starts, positions, "right") - 1


def _hash_ngrams(words: Words, ends: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram that ends at each position, using each word's length and last eight bytes."""
    uint64_view = sliding_uint64_view(words.data)
    hashes = np.zeros(len(ends), np.uint64)
    for lag in range(ngram_size):
        end_offsets = words.spaces[ends - lag + 1]
        lengths = (end_offsets - words.spaces[ends - lag] - 1).astype(np.uint64)
        hashes = mix64(
            (hashes + lengths)
            ^ (uint64_view[end_offsets - 8] >> (64 - 8 * np.minimum(lengths, 8)))
        )
    return hashes


def bucket_keys(words: Words, ends: np.ndarray, width: int) -> np.ndarray:
    """Build keys from the suffix block's hash (high 32 bits, identifying the bucket) and the prefix hash (low 32)."""
    block_size = min(BLOCK_WORDS, width)
    return (_hash_ngrams(words, ends, block_size) >> 32 << 32) | (
        _hash_ngrams(words, ends - block_size, width - block_size) >> 32
    )


def window_bytes(words: Words, end: int, width: int) -> bytes:
    """Return a window's bytes, including the surrounding spaces so that it only matches whole words."""
    return words.data[words.spaces[end + 1 - width] : words.spaces[end + 1] + 1]


def item_windows(items: Words, window_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width and its windows' end positions. A non-empty item shorter than ``window_words`` is one window."""
    word_counts = np.diff(items.text_starts)
    widths = np.minimum(word_counts, window_words)
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        yield width, concat_ranges(
            items.text_starts[:-1][mask] + width - 1, word_counts[mask] - width + 1
        )


def _max_shift(width: int) -> int:
    return min(width - min(BLOCK_WORDS, width) + 1, _MAX_SHIFT)


class Prefilter(NamedTuple):
    """A filter that rules out most text positions. Prefilters for partitions of a benchmark merge with bitwise OR.

    Four fifths of the ``cells`` are the shift table. Bit ``s`` of a block's cell is set if the block occurs ``s`` words
    before the end of a pattern, so the lowest set bit is the shift. The rest is a Bloom filter of the bucket keys. Each
    of the ``widths`` is searched separately, so that a few short patterns do not shorten every shift.
    """

    widths: Sequence[int]
    cells: np.ndarray

    @classmethod
    def empty(cls, widths: Sequence[int], size_bytes: int) -> Prefilter:
        return cls(widths, np.zeros(40 * (size_bytes // 40 or 1), np.uint8))

    def _slots(self, words: Words, ends: np.ndarray, width: int) -> np.ndarray:
        hashes = mix64(_hash_ngrams(words, ends, min(BLOCK_WORDS, width)) + width)
        return ((hashes >> 32) * (len(self.cells) // 5 * 4) >> 32).astype(np.int64)

    def _marks(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the Bloom filter and, for each key, the index of a 64-bit word and a mask of up to four bits."""
        bloom = self.cells[len(self.cells) // 5 * 4 :].view("<u8")
        hashes = mix64(keys)
        bitmasks = np.bitwise_or.reduce(
            [np.uint64(1) << (hashes >> shift & 63) for shift in (8, 14, 20, 26)]
        )
        return bloom, ((hashes >> 32) * len(bloom) >> 32).astype(np.int64), bitmasks

    def add(self, items: Words, window_words: int) -> None:
        for width, ends in item_windows(items, window_words):
            for shift in range(_max_shift(width)):
                self.cells[self._slots(items, ends - shift, width)] |= 1 << shift
            np.bitwise_or.at(*self._marks(bucket_keys(items, ends, width)))

    def shifts(self, words: Words, ends: np.ndarray, width: int) -> np.ndarray:
        return np.minimum(
            _LOWEST_BIT[self.cells[self._slots(words, ends, width)]], _max_shift(width)
        )

    def _stops(self, words: Words, width: int) -> np.ndarray:
        """Return the word positions at which the shift table cannot rule out the end of a pattern."""
        total_words = words.text_starts[-1]
        cursors = np.arange(width - 1, total_words, _SEGMENT_WORDS)
        limits = np.minimum(cursors + _SEGMENT_WORDS, total_words)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts(words, cursors, width)
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.sort(np.concatenate(candidate_ends))

    def candidates(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with the end positions and bucket keys of candidate matches that lie within one text."""
        for width in self.widths:
            ends = self._stops(words, width)
            keys = bucket_keys(words, ends, width)
            bloom, indices, bitmasks = self._marks(keys)
            is_candidate = (bloom[indices] & bitmasks == bitmasks) & (
                ends + 1 - width >= words.text_starts[text_index_at(words, ends)]
            )
            yield width, ends[is_candidate], keys[is_candidate]


def _build_buckets(
    items: Words, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = bucket_keys(items, ends, width)
    order = np.argsort(keys)
    keys, ends, pattern_ids = keys[order], ends[order], np.arange(len(ends))
    run_bounds = np.append(run_starts(keys), len(keys))
    for run in np.flatnonzero(np.diff(run_bounds) > 1):
        seen: dict[bytes, int] = {}
        for i in range(run_bounds[run], run_bounds[run + 1]):
            pattern_ids[i] = seen.setdefault(window_bytes(items, ends[i], width), i)
    _, unique_indices = np.unique(
        pattern_ids * len(items.text_starts) + text_index_at(items, ends),
        return_index=True,
    )
    pattern_starts = run_starts(pattern_ids[unique_indices])
    offsets = items.spaces[ends[unique_indices] + 1 - width]
    return (
        keys[unique_indices[pattern_starts]],
        np.append(pattern_starts, len(unique_indices)).astype(np.int32),
        offsets.astype(np.int32),
    )


def build_patterns(items: Words, window_words: int, first_item: int = 0) -> Patterns:
    buckets = {
        width: _build_buckets(items, ends, width)
        for width, ends in item_windows(items, window_words)
    }
    return Patterns(items.data, first_item, items.spaces[items.text_starts], buckets)


def group_passages(
    words: Words, width: int, ends: np.ndarray
) -> Iterator[tuple[int, bytes, list[int], int]]:
    """Yield (text index, window bytes, start positions, first index in ``ends``) per text and distinct window."""
    text_indices = text_index_at(words, ends)
    rows = np.column_stack(
        [
            text_indices,
            ends,
            ends + 1 - width - words.text_starts[text_indices],
            np.arange(len(ends)),
        ]
    )
    for text_index, text_rows in groupby(map(np.ndarray.tolist, rows), itemgetter(0)):
        occurrences: dict[bytes, tuple[list[int], int]] = {}
        for _, end, start, index in text_rows:
            occurrences.setdefault(window_bytes(words, end, width), ([], index))[
                0
            ].append(start)
        for passage, (starts, index) in occurrences.items():
            yield text_index, passage, starts, index


def search(
    words: Words, prefilter: Prefilter, shards: Sequence[Patterns]
) -> Iterator[tuple[int, int, list[int], np.ndarray]]:
    """Yield (text index, width, start positions, matching item indices) per text, shard and pattern found in both."""
    for width, ends, candidate_keys in prefilter.candidates(words):
        for shard in (shard for shard in shards if width in shard.keys_edges_places):
            keys, pattern_bounds, offsets = shard.keys_edges_places[width]
            key_ranges = np.column_stack(
                [
                    np.searchsorted(keys, candidate_keys, side)
                    for side in ("left", "right")
                ]
            )
            hits = np.flatnonzero(key_ranges[:, 0] < key_ranges[:, 1])
            for text_index, passage, starts, hit_index in group_passages(
                words, width, ends[hits]
            ):
                for pattern_index in range(*key_ranges[hits[hit_index]]):
                    pattern_offsets = offsets[
                        pattern_bounds[pattern_index] : pattern_bounds[
                            pattern_index + 1
                        ]
                    ]
                    if shard.data.startswith(passage, pattern_offsets[0]):
                        item_indices = (
                            shard.first_item
                            + np.searchsorted(
                                shard.item_offsets, pattern_offsets, "right"
                            )
                            - 1
                        )
                        yield text_index, width, starts, item_indices
