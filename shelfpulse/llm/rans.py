"""Block codec using static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved lanes (Giesen, 2014).

The id at position ``i`` is assigned to lane ``i % lanes``. Each step is vectorised across the lanes, which share one
stream of 32-bit words. Every ``interval`` steps, a checkpoint records the lane states and the stream position, so each
segment can be decoded independently and verified against its own checksum.

Encoded block layout (little-endian)::

    ids u32, lanes u32, interval u32
    per checkpoint: words left in the stream u32, CRC-32 of the segment's ids as u32, lanes * state i64
    words u32 ...
"""

from __future__ import annotations

import zlib

import numpy as np

PRECISION = 20
MAX_LANES = 1024
CHECKPOINT_STEPS = 512

_TOTAL_FREQUENCY = 1 << PRECISION
_MIN_STATE = 1 << 31
_HEADER_BYTES = 12


class CorruptBlockError(ValueError):
    """Raised when stored data fails an integrity check, such as a checksum mismatch."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to ``2 ** PRECISION``. Every observed id gets at least 1."""
    seen = counts > 0
    if seen.sum() > _TOTAL_FREQUENCY:
        raise ValueError(f"at most {_TOTAL_FREQUENCY} different ids can be coded")
    frequencies = seen + (
        counts / max(counts.sum(), 1) * (_TOTAL_FREQUENCY - seen.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("words_left", "<u4"), ("checksum", "<u4"), ("states", "<i8", (lanes,))]
    )


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class RansCoder:
    """Encodes and decodes blocks of ids using a fixed frequency table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._widths = frequencies.astype(np.int64)
        if self._widths.sum() != _TOTAL_FREQUENCY:
            raise CorruptBlockError("the frequency table does not add up")
        self._starts = np.cumsum(self._widths) - self._widths
        self._id_at = np.repeat(
            np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))),
            self._widths,
        )

    def encode(
        self,
        ids: np.ndarray,
        max_lanes: int = MAX_LANES,
        interval: int = CHECKPOINT_STEPS,
    ) -> bytes:
        lanes = min(max_lanes, len(ids) // interval + 1)
        segment_size = lanes * interval
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
        states = np.full(lanes, _MIN_STATE, np.int64)
        words = []
        n_written = 0
        for offset in reversed(range(0, len(ids), lanes)):
            symbols = ids[offset : offset + lanes].astype(np.intp)
            frequencies = self._widths[symbols]
            active_states = states[: len(symbols)]
            if not frequencies.all():
                raise ValueError("an id has no frequency in the table")
            overflow_lanes = np.flatnonzero(
                active_states >> (63 - PRECISION) >= frequencies
            )
            words.append(active_states[overflow_lanes].astype("<u4").tobytes())
            n_written += len(overflow_lanes)
            active_states[overflow_lanes] >>= 32
            quotients, remainders = np.divmod(active_states, frequencies)
            active_states[:] = (
                (quotients << PRECISION) + remainders + self._starts[symbols]
            )
            if offset % segment_size == 0:
                checkpoints[offset // segment_size] = (
                    n_written,
                    _checksum(ids[offset : offset + segment_size]),
                    states,
                )
        header = np.array([len(ids), lanes, interval], "<u4")
        return b"".join([header.tobytes(), checkpoints.tobytes(), *reversed(words)])

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, decoding only the segments that contain them."""
        size, lanes, interval = np.frombuffer(block, "<u4", 3).tolist()
        segment_size = lanes * interval
        stop = size if stop is None else min(stop, size)
        checkpoints = np.frombuffer(
            block, _checkpoint_dtype(lanes), -(-size // segment_size), _HEADER_BYTES
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        ids = np.empty(size, "<u4")
        for offset in range(start - start % segment_size, stop, segment_size):
            self._decode_stretch(
                checkpoints[offset // segment_size],
                words,
                ids[offset : offset + segment_size],
            )
        return ids[start:stop]

    def _decode_stretch(
        self, checkpoint: np.void, words: np.ndarray, ids: np.ndarray
    ) -> None:
        states = checkpoint["states"].copy()
        read_pos = len(words) - int(checkpoint["words_left"])
        for offset in range(0, len(ids), len(states)):
            states = states[: len(ids) - offset]
            slots = states & (_TOTAL_FREQUENCY - 1)
            ids[offset : offset + len(states)] = symbols = self._id_at[slots].astype(
                np.intp
            )
            states = (
                self._widths[symbols] * (states >> PRECISION)
                + slots
                - self._starts[symbols]
            )
            underflow_lanes = np.flatnonzero(states < _MIN_STATE)
            if read_pos + len(underflow_lanes) > len(words):
                raise CorruptBlockError("the coded stream ends too early")
            states[underflow_lanes] = (states[underflow_lanes] << 32) | words[
                read_pos : read_pos + len(underflow_lanes)
            ]
            read_pos += len(underflow_lanes)
        if _checksum(ids) != checkpoint["checksum"]:
            raise CorruptBlockError("the decoded ids do not match their checksum")
