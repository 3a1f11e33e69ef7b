"""Co-locate identical windows of a corpus without shuffling every window.

A window's *anchor* is the minimum hash of its fixed-length substrings (a minimizer: Roberts et al., 2004). Identical
windows have the same anchor, and adjacent windows usually do too. A window whose anchor occurs only once in the corpus
cannot be a duplicate. Every other anchor is assigned a partition key, ``home``: one of the text blocks that contain it.
The anchors of a duplicated passage share that key, so the passage is shuffled as a single row.

Both the input and the output are text chunks with columns ``row_key``, ``start`` (offset in the document) and ``data``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import (
    Batches,
    rebatch_by_bytes,
    sliding_uint64_view,
    run_starts,
    mix64,
)
from shelfpulse.operators.joins import lookup_join

_CACHE_FRIENDLY_BYTES = 1 << 16
_BATCH_BYTES = 4 << 20


def _substring_hashes(data: bytes, length: int, seed: int) -> np.ndarray:
    hashed_length = 8 if length >= 8 else 1
    values = (
        sliding_uint64_view(data)
        if hashed_length == 8
        else np.frombuffer(data, np.uint8)
    )
    hashes = mix64(values + np.uint64(seed))
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        hashed_length += step
    return hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` values, comparing only the upper 32 bits."""
    minima = (values >> 32 << 32) | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def _build_anchor_segments(
    chunks: pa.RecordBatch,
    window_size: int,
    anchor_size: int,
    block_size: int,
    seed: int,
) -> pa.RecordBatch:
    """Return one row per run of windows with the same anchor. ``uses`` counts the positions it was selected from."""
    texts = chunks["data"].to_pylist()
    bounds = np.cumsum([0, *map(len, texts)])
    hashes = _substring_hashes(b"".join(texts), anchor_size, seed)
    anchor_positions = _sliding_argmin(hashes, window_size - anchor_size + 1)

    run_offsets = np.union1d(run_starts(anchor_positions), bounds[:-1])
    chunk_indices = np.searchsorted(bounds, run_offsets, "right") - 1
    counts = (
        np.minimum(
            np.append(run_offsets[1:], len(anchor_positions)),
            bounds[chunk_indices + 1] - window_size + 1,
        )
        - run_offsets
    )
    run_offsets, chunk_indices, counts = (
        run_offsets[counts > 0],
        chunk_indices[counts > 0],
        counts[counts > 0],
    )
    anchors = hashes[anchor_positions[run_offsets]].view(np.int64)

    segment_starts = run_starts(chunk_indices, anchors)
    chunk_indices = chunk_indices[segment_starts]
    row_keys, chunk_starts = (
        chunks[name].to_numpy()[chunk_indices] for name in ("row_key", "start")
    )
    offsets = run_offsets[segment_starts] - bounds[chunk_indices]
    return pa.record_batch(
        {
            "anchor": anchors[segment_starts],
            "uses": np.diff(segment_starts, append=len(anchors)),
            "block": row_keys
            ^ mix64(((chunk_starts + offsets) // block_size).view(np.uint64)).view(
                np.int64
            ),
            "row_key": row_keys,
            "start": chunk_starts,
            "offset": offsets,
            "windows": np.add.reduceat(counts, segment_starts),
        }
    )


def _extract_passages(chunks: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Extract the text of each chunk's segments, merging adjacent segments with the same ``home``."""
    chunk_indices = np.repeat(
        np.arange(len(chunks)), chunks["segments"].value_lengths().to_numpy()
    )
    offsets, counts, home_blocks = (
        field.to_numpy() for field in chunks["segments"].flatten().flatten()
    )
    skipped_windows = offsets - (np.cumsum(counts) - counts)
    passage_starts = run_starts(chunk_indices, home_blocks, skipped_windows)
    chunk_indices = chunk_indices[passage_starts]
    offsets = offsets[passage_starts]
    sizes = np.add.reduceat(counts, passage_starts) + window_size - 1
    texts = chunks["data"].to_pylist()
    slices = zip(chunk_indices.tolist(), offsets.tolist(), sizes.tolist(), strict=True)
    return pa.record_batch(
        {
            "row_key": chunks["row_key"].to_numpy()[chunk_indices],
            "start": chunks["start"].to_numpy()[chunk_indices] + offsets,
            "data": pa.array(
                [
                    texts[index][offset : offset + size]
                    for index, offset, size in slices
                ],
                pa.binary(),
            ),
            "bytes": sizes,
            "home": home_blocks[passage_starts],
        }
    )


def find_candidate_passages(
    chunks: DataFrame, window_size: int, anchor_size: int, block_size: int, seed: int
) -> DataFrame:
    """Return the passages of ``chunks`` that may contain duplicates, with their size (``bytes``) and ``home`` key.

    Every duplicated window lies in exactly one passage, and all its copies lie in passages with the same ``home``.
    ``window_size``, ``anchor_size`` and ``block_size`` are in bytes. Each chunk must contain at least one window.
    """

    def compute_segments(*columns: str) -> DataFrame:
        def segment_batches(batches: Batches) -> Batches:
            for batch in rebatch_by_bytes(batches, "data", _BATCH_BYTES):
                sub_batches = rebatch_by_bytes([batch], "data", _CACHE_FRIENDLY_BYTES)
                yield pa.concat_batches(
                    [
                        _build_anchor_segments(
                            sub_batch, window_size, anchor_size, block_size, seed
                        ).select(columns)
                        for sub_batch in sub_batches
                    ]
                )

        return chunks.mapInArrow(
            segment_batches, ", ".join(f"{name} long" for name in columns)
        )

    def extract_candidates(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "data", _BATCH_BYTES):
            yield _extract_passages(batch, window_size)

    # Hashing the text twice is cheaper than materializing the segments.
    home_blocks = compute_segments("anchor", "uses", "block").groupBy("anchor")
    home_blocks = (
        home_blocks.agg(F.sum("uses").alias("uses"), F.min("block").alias("home"))
        .filter("uses > 1")
        .drop("uses")
    )
    candidate_segments = lookup_join(
        compute_segments("anchor", "row_key", "start", "offset", "windows"),
        home_blocks,
        "anchor",
        "inner",
    )
    segments_agg = F.sort_array(
        F.collect_list(F.struct("offset", "windows", "home"))
    ).alias("segments")
    candidate_chunks = chunks.join(
        candidate_segments.groupBy("row_key", "start").agg(segments_agg),
        ["row_key", "start"],
    )
    return candidate_chunks.mapInArrow(
        extract_candidates,
        "row_key long, start long, data binary, bytes long, home long",
    )
