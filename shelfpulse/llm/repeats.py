"""Exact substring deduplication across the corpus, using suffix arrays.

A *window* is ``min_length`` consecutive bytes of one document. A byte is removed if it is in a window that also occurs
earlier, either in a document with a smaller id or at a lower offset in the same document. Windows are evaluated on the
original input and may overlap. See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).

A suffix array of the whole corpus would not fit on one machine, so :mod:`anchors` routes identical windows to the same
bucket (the ``home`` column), and :mod:`bwt` indexes a few buckets at a time. Buckets larger than ``shard_bytes`` are
salted across several shards. Each shard reports its local duplicates and forwards its first occurrences to the next
pass, which regroups them using longer anchors. Once the anchor covers the whole window, each pass at least halves the
remaining data. Hashes are only used for partitioning; every removal is based on an exact byte match.

Null text is treated as empty. Among rows with the same id, one is treated as earlier, so duplicate rows are
deduplicated like any other exact copy. Null ids sort last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.anchors import find_candidate_passages
from shelfpulse.llm.batches import (
    Batches,
    rebatch_by_bytes,
    merge_spans,
    concat_ranges,
    run_starts,
    to_span_array,
)
from shelfpulse.llm.bwt import find_repeated_windows
from shelfpulse.llm.rows import with_row_key, utf8_of
from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.workspace import Scratch, shuffles_freed

MIN_LENGTH = 100
SHARD_BYTES = 1 << 20

# Anchors start at about a third of a window: long enough to be rare, short enough for many windows to share one.
_INITIAL_ANCHOR_RATIO = 0.315
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def _pieces(texts: DataFrame, min_length: int, windows_per_chunk: int) -> DataFrame:
    """Split the texts into overlapping chunks so that each window is contained in exactly one chunk."""
    starts = F.sequence(
        F.lit(0), F.length("text") - min_length, F.lit(windows_per_chunk)
    )
    chunks = texts.filter(F.length("text") >= min_length).select(
        "*", F.explode(starts).alias("start")
    )
    data = F.substring("text", F.col("start") + 1, windows_per_chunk + min_length - 1)
    return chunks.select("row_key", F.col("start").cast("long"), data.alias("data"))


def _rebatch_by_shard(batches: Batches, min_bytes: int) -> Iterator[pa.Table]:
    """Regroup passages sorted by shard into tables of complete shards, flushing once ``min_bytes`` is reached."""
    buffered = []
    buffered_bytes = 0
    current_shard = None
    for batch in batches:
        buckets, salts, sizes = (
            batch[name].to_numpy() for name in ("home", "salt", "bytes")
        )
        shard_starts = run_starts(buckets, salts)
        offset = 0
        for start, shard_size in zip(
            shard_starts.tolist(),
            np.add.reduceat(sizes, shard_starts).tolist(),
            strict=True,
        ):
            shard = (buckets[start], salts[start])
            if buffered_bytes >= min_bytes and shard != current_shard:
                yield pa.Table.from_batches([*buffered, batch[offset:start]])
                buffered, buffered_bytes, offset = [], 0, start
            buffered_bytes = buffered_bytes + shard_size
            current_shard = shard
        buffered.append(batch[offset:])
    if buffered_bytes:
        yield pa.Table.from_batches(buffered)


def _classify_spans(passages: pa.Table, min_length: int) -> pa.RecordBatch:
    """Return duplicate spans (null ``data``) and unresolved spans that may have an earlier match in another shard."""
    passages = passages.sort_by([("row_key", "ascending"), ("start", "ascending")])
    text = b"".join(passages["data"].to_pylist())
    sizes = passages["bytes"].to_numpy()
    offsets = np.cumsum(sizes) - sizes
    is_window_start = np.ones(len(text), bool)
    is_window_start[
        concat_ranges(
            offsets + sizes - min_length + 1, np.full(len(sizes), min_length - 1)
        )
    ] = False
    repeated = find_repeated_windows(
        np.frombuffer(text, np.uint8), is_window_start, min_length
    )
    unresolved = (
        is_window_start & ~repeated & np.repeat(passages["is_split"].to_numpy(), sizes)
    )

    starts = np.union1d(run_starts(repeated, unresolved), offsets)
    stops = np.append(starts[1:], len(text)) + min_length - 1
    should_emit = repeated[starts] | unresolved[starts]
    starts, stops = starts[should_emit], stops[should_emit]
    passage_indices = np.searchsorted(offsets, starts, "right") - 1
    shifts = (passages["start"].to_numpy() - offsets)[passage_indices]
    data = [
        text[start:stop] if unresolved[start] else None
        for start, stop in zip(starts, stops, strict=True)
    ]
    return pa.record_batch(
        {
            "row_key": passages["row_key"].to_numpy()[passage_indices],
            "start": starts + shifts,
            "stop": stops + shifts,
            "data": pa.array(data, pa.binary()),
        }
    )


def _classify_spans_by_shard(
    passages: DataFrame, skewed_buckets: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    def classify_partition(batches: Batches) -> Batches:
        for shards in _rebatch_by_shard(batches, shard_bytes // 8):
            yield _classify_spans(shards, min_length)

    salt = F.pmod(F.xxhash64("row_key", "start"), F.coalesce("shards", F.lit(1)))
    salted = lookup_join(passages, broadcast_if_small(skewed_buckets), "home")
    salted = salted.withColumns({"salt": salt, "is_split": F.col("shards").isNotNull()})
    shards = salted.repartition("home", "salt").sortWithinPartitions("home", "salt")
    return shards.mapInArrow(
        classify_partition, "row_key long, start long, stop long, data binary"
    )


def _find_repeated_spans(
    texts: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    scratch = Scratch(texts.sparkSession, "repeats")
    chunks = _pieces(texts, min_length, shard_bytes // 8)
    spans = []
    block_size = shard_bytes // (4 * min_length)
    for iteration in count(1):
        anchor_length = min_length - int(
            min_length * (1 - _INITIAL_ANCHOR_RATIO)
        ) // 4 ** (iteration - 1)
        passages = scratch.store(
            find_candidate_passages(
                chunks, min_length, anchor_length, block_size, seed=iteration
            )
        )
        buckets = passages.groupBy("home").agg(
            F.ceil(F.sum("bytes") / shard_bytes).alias("shards")
        )
        skewed_buckets = scratch.store(buckets.filter("shards > 1"))
        classified = scratch.store(
            _classify_spans_by_shard(passages, skewed_buckets, min_length, shard_bytes)
        )
        scratch.discard(passages, skewed_buckets)
        spans.append(classified.filter("data IS NULL").drop("data"))
        chunks = classified.filter("data IS NOT NULL").drop("stop")
        if chunks.isEmpty():
            return reduce(DataFrame.unionByName, spans)


def _remove_spans(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text", 4 << 20):
        texts = batch["text"].to_pylist()
        spans = [
            merge_spans(map(tuple, raw_spans or ()))
            for raw_spans in batch["spans"].to_pylist()
        ]
        cleaned_texts = []
        for text, removed_spans in zip(texts, spans, strict=True):
            bounds = [
                0,
                *(bound for span in removed_spans for bound in span),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:stop]
                    for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": to_span_array(spans),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document.

    The result has ``doc_id``, ``n_bytes``, the removed ``spans``, and the remaining content as bytes (``kept``) and as
    a string (``text``). Spans are maximal half-open ranges of UTF-8 bytes. If a span splits a character, its remaining
    bytes become U+FFFD in ``text``. ``shard_bytes`` does not affect the result; each task needs about 100 times that
    much memory.
    """
    if min_length < 1 or shard_bytes < 8 * min_length:
        raise ValueError(
            "min_length must be at least 1, and shard_bytes at least eight times min_length"
        )
    texts = with_row_key(docs, "doc_id", "text").select(
        "row_key", "doc_id", utf8_of().alias("text")
    )
    with shuffles_freed(docs.sparkSession):
        spans = _find_repeated_spans(texts, min_length, shard_bytes).groupBy("row_key")
    # Force a sort-merge join. Spans compress so well that Spark's file-based size estimate would otherwise
    # trigger a broadcast far above the threshold.
    spans_by_doc = spans.agg(
        F.collect_list(F.array("start", "stop")).alias("spans")
    ).hint("merge")
    texts_with_spans = texts.join(spans_by_doc, "row_key", "left")
    cleaned = texts_with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
