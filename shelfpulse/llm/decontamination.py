"""Detect and remove benchmark contamination in a corpus.

Each task scans its documents once with :mod:`wu_manber`, regardless of benchmark size. The benchmark is profiled first.
If all its lookup tables fit in ``memory_bytes`` (about 50 MB of prose with the default), they are broadcast and nothing
is shuffled. Otherwise the executors build a bounded-size prefilter and only that is broadcast. The few passages that
pass the prefilter are then joined to the benchmark's windows on bucket and passage bytes.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A document or item with null text has
no words and never matches. Benchmark rows with the same id count as one item. An item with a null id contributes to
``spans`` but is omitted from ``item_ids``. Every document row produces a result row, regardless of its id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.sums import total
from shelfpulse.llm import wu_manber
from shelfpulse.llm.batches import (
    Batches,
    rebatch_by_bytes,
    merge_spans,
    to_span_array,
    slice_by_weight,
)
from shelfpulse.llm.rows import with_row_key, text_of, utf8_of, without
from shelfpulse.llm.wu_manber import Patterns, Prefilter, Words, split_words
from shelfpulse.operators.joins import lookup_join
from shelfpulse.workspace import Scratch

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
MEMORY_BYTES = 256 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS_FIELD = "spans array<struct<start: long, stop: long>>"
_HITS_SCHEMA = f"doc_id long, n_words long, {_SPANS_FIELD}, item_ids array<string>"
_PASSAGE_KEY = ["bucket", "passage"]
_BYTES_PER_ITEM = 32
_BUCKET_BYTES_PER_WORD = 16
_SIEVE_BYTES_PER_WORD = 10
_MIN_PREFILTER_BYTES = 1 << 18
_MAX_PREFILTER_TASKS = 64
_PAGE_BYTES = 1 << 18
_BATCH_BYTES = 4 << 20
_BATCH_IDS = 1 << 18
_NO_ID = -1


class _Benchmark(NamedTuple):
    """Benchmark ``items``, their distinct window ``widths``, and upper bounds on their lookup table sizes."""

    items: DataFrame
    window_words: int
    shard_bytes: int
    widths: list[int]
    sieve_bytes: int
    bucket_bytes: int

    def fits_in(self, memory_bytes: int) -> bool:
        return self.sieve_bytes + self.bucket_bytes <= memory_bytes


def _profile_benchmark(
    benchmark: DataFrame, window_words: int, shard_bytes: int, memory_bytes: int
) -> _Benchmark:
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), utf8_of().alias("text")
    )
    with_word_counts = items.withColumn(
        "words", F.regexp_count(text_of(), F.lit(_WORD_PATTERN))
    )
    total_words, total_bytes, widths = with_word_counts.agg(
        total("words"),
        total(
            F.length("text").cast("long")
            + F.octet_length(text_of("item_id"))
            + _BYTES_PER_ITEM
        ),
        F.collect_set(F.least("words", F.lit(window_words))),
    ).first()
    prefilter_bytes = min(
        max(_SIEVE_BYTES_PER_WORD * total_words, _MIN_PREFILTER_BYTES),
        memory_bytes // 4,
    )
    bucket_bytes = total_bytes + _BUCKET_BYTES_PER_WORD * total_words
    return _Benchmark(
        items,
        window_words,
        shard_bytes,
        sorted(set(widths) - {0}),
        prefilter_bytes,
        bucket_bytes,
    )


def _broadcast_search(
    benchmark: _Benchmark,
) -> tuple[Callable[[Words], Iterator[tuple]], pa.Array]:
    """Broadcast the benchmark's lookup tables. Return a search function for tasks and the item ids in index order."""
    broadcast = benchmark.items.sparkSession.sparkContext.broadcast
    items = benchmark.items.toArrow()
    prefilter = Prefilter.empty(benchmark.widths, benchmark.sieve_bytes)
    shard_broadcasts = []
    for shard in slice_by_weight(
        pc.binary_length(items["text"]).to_numpy() + _BYTES_PER_ITEM,
        benchmark.shard_bytes,
    ):
        item_words = split_words(items["text"][shard].to_pylist())
        prefilter.add(item_words, benchmark.window_words)
        shard_broadcasts.append(
            broadcast(
                tuple(
                    wu_manber.build_patterns(
                        item_words, benchmark.window_words, shard.start
                    )
                )
            )
        )
    prefilter_broadcast = broadcast(tuple(prefilter))

    def search(words: Words) -> Iterator[tuple]:
        return wu_manber.search(
            words,
            Prefilter(*prefilter_broadcast.value),
            [Patterns(*shard.value) for shard in shard_broadcasts],
        )

    return search, items["item_id"].cast(pa.string()).combine_chunks()


def _collect_item_ids(
    matched_items: list[list[np.ndarray]], sorted_ids: pa.Array, ranks: np.ndarray
) -> pa.Array:
    """Return each text's distinct matched item ids. ``ranks`` maps an item index to its position in ``sorted_ids``."""
    matched_ranks = [
        np.setdiff1d(ranks[np.concatenate(matches)], _NO_ID) if matches else ranks[:0]
        for matches in matched_items
    ]
    offsets = np.cumsum([0, *map(len, matched_ranks)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, sorted_ids.take(np.concatenate(matched_ranks))
    )


def _find_hits_by_broadcast(texts: DataFrame, benchmark: _Benchmark) -> DataFrame:
    search, item_ids = _broadcast_search(benchmark)
    sorted_ids = item_ids.unique().drop_null().sort()
    ranks = pc.index_in(item_ids, sorted_ids).fill_null(_NO_ID).to_numpy()
    ids_broadcast = texts.sparkSession.sparkContext.broadcast((sorted_ids, ranks))

    def search_texts(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            words = split_words(batch["text"].to_pylist())
            spans, matched_items = [[] for _ in range(len(batch))], [
                [] for _ in range(len(batch))
            ]
            for text_index, width, starts, item_indices in search(words):
                spans[text_index] += merge_spans(
                    (start, start + width) for start in starts
                )
                matched_items[text_index].append(item_indices)
            # Split the output, since a preamble shared by many items makes the id lists far larger than the texts.
            for row_slice in slice_by_weight(
                np.array([sum(map(len, matches)) for matches in matched_items]),
                _BATCH_IDS,
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_words": np.diff(words.text_starts)[row_slice],
                        "spans": to_span_array(map(merge_spans, spans[row_slice])),
                        "item_ids": _collect_item_ids(
                            matched_items[row_slice], *ids_broadcast.value
                        ),
                    }
                )

    return texts.mapInArrow(search_texts, _HITS_SCHEMA)


def _decontaminate_by_broadcast(docs: DataFrame, benchmark: _Benchmark) -> DataFrame:
    search, _ = _broadcast_search(benchmark)

    def drop_matching_rows(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
            for row_slice in slice_by_weight(
                pc.binary_length(texts).to_numpy(), _BATCH_BYTES
            ):
                is_clean = np.ones(row_slice.stop - row_slice.start, bool)
                is_clean[
                    [
                        text_index
                        for text_index, *_ in search(
                            split_words(texts[row_slice].to_pylist())
                        )
                    ]
                ] = False
                yield batch[row_slice].filter(is_clean)

    return docs.mapInArrow(drop_matching_rows, docs.schema)


def _build_prefilter(benchmark: _Benchmark) -> Prefilter:
    """Build partial prefilters in a bounded number of tasks, then merge them page by page with bitwise OR."""
    items, window_words, shard_bytes, widths, prefilter_bytes, bucket_bytes = benchmark

    def build_pages(batches: Batches) -> Batches:
        prefilter = Prefilter.empty(widths, prefilter_bytes)
        for batch in rebatch_by_bytes(batches, "text", shard_bytes):
            prefilter.add(split_words(batch["text"].to_pylist()), window_words)
        for offset in range(0, len(prefilter.cells), _PAGE_BYTES):
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "cells": [prefilter.cells[offset : offset + _PAGE_BYTES].tobytes()],
                }
            )

    def merge_pages(pages: pa.Table) -> pa.Table:
        cells = np.bitwise_or.reduce(
            [np.frombuffer(page, np.uint8) for page in pages["cells"].to_pylist()]
        )
        return pa.table({"offset": pages["offset"][:1], "cells": [cells.tobytes()]})

    page_schema = "offset long, cells binary"
    num_partitions = min(
        math.ceil(bucket_bytes / (1 + prefilter_bytes)), _MAX_PREFILTER_TASKS
    )
    merged_pages = (
        items.repartition(num_partitions or 1)
        .mapInArrow(build_pages, page_schema)
        .groupBy("offset")
        .applyInArrow(merge_pages, page_schema)
    )
    return Prefilter(
        widths,
        np.frombuffer(
            b"".join(cells for _, cells in sorted(merged_pages.collect())), np.uint8
        ),
    )


def _explode_windows(benchmark: _Benchmark) -> DataFrame:
    """Return one row per benchmark window, with its ``bucket`` key, ``passage`` bytes and ``item_id``."""
    items, window_words, shard_bytes, *_, bucket_bytes = benchmark

    def extract_windows(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", shard_bytes // window_words):
            words = split_words(batch["text"].to_pylist())
            for width, ends in wu_manber.item_windows(words, window_words):
                yield pa.record_batch(
                    {
                        "bucket": wu_manber.bucket_keys(words, ends, width).view(
                            np.int64
                        ),
                        "passage": [
                            wu_manber.window_bytes(words, end, width)
                            for end in ends.tolist()
                        ],
                        "item_id": batch["item_id"].take(
                            wu_manber.text_index_at(words, ends)
                        ),
                    }
                )

    repartitioned = items.repartition(math.ceil(bucket_bytes / (8 * _BATCH_BYTES)) or 1)
    return repartitioned.mapInArrow(
        extract_windows, "bucket long, passage binary, item_id string"
    )


def _prefilter_passages(texts: DataFrame, benchmark: _Benchmark) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``n_words`` and ``candidates``, the passages that pass the prefilter."""
    prefilter_broadcast = texts.sparkSession.sparkContext.broadcast(
        tuple(_build_prefilter(benchmark))
    )
    candidates_type = pa.list_(
        pa.struct(
            {
                "bucket": pa.int64(),
                "passage": pa.binary(),
                "spans": to_span_array([]).type,
            }
        )
    )

    def find_candidates(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES // 4):
            words = split_words(batch["text"].to_pylist())
            candidates = [[] for _ in range(len(batch))]
            for width, ends, keys in Prefilter(*prefilter_broadcast.value).candidates(
                words
            ):
                buckets = keys.view(np.int64).tolist()
                for (
                    text_index,
                    passage,
                    starts,
                    window_index,
                ) in wu_manber.group_passages(words, width, ends):
                    candidates[text_index].append(
                        (
                            buckets[window_index],
                            passage,
                            merge_spans((start, start + width) for start in starts),
                        )
                    )
            with_word_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(words.text_starts))
            )
            yield with_word_counts.append_column(
                "candidates", pa.array(candidates, candidates_type)
            )

    schema = f"row_key long, doc_id long, n_words long, candidates array<struct<bucket long, passage binary, {_SPANS_FIELD}>>"
    return texts.select("row_key", "doc_id", utf8_of().alias("text")).mapInArrow(
        find_candidates, schema
    )


def _find_hits_by_join(texts: DataFrame, benchmark: _Benchmark) -> DataFrame:
    def merge_row_spans(batches: Batches) -> Batches:
        for batch in batches:
            spans = (
                merge_spans((span["start"], span["stop"]) for span in row)
                for row in batch["spans"].to_pylist()
            )
            yield batch.set_column(
                batch.schema.get_field_index("spans"), "spans", to_span_array(spans)
            )

    # A retry may generate different keys, which is safe: they only need to be consistent within the materialized table.
    keyed_texts = texts.withColumn("row_key", F.monotonically_increasing_id())
    prefiltered = Scratch(texts.sparkSession, "decontamination").store(
        _prefilter_passages(keyed_texts, benchmark)
    )
    matches = lookup_join(
        prefiltered.select("row_key", F.inline("candidates")),
        _explode_windows(benchmark),
        _PASSAGE_KEY,
        "inner",
    )
    hits = matches.groupBy("row_key").agg(
        F.flatten(F.collect_set("spans")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return (
        prefiltered.join(hits, "row_key", "left")
        .select("doc_id", "n_words", *hit_columns)
        .mapInArrow(merge_row_spans, _HITS_SCHEMA)
    )


def _decontaminate_by_join(docs: DataFrame, benchmark: _Benchmark) -> DataFrame:
    keyed_docs = with_row_key(docs, "doc_id", "text")
    candidates = _prefilter_passages(keyed_docs, benchmark).select(
        "row_key", F.inline("candidates")
    )
    return without(
        keyed_docs,
        lookup_join(candidates, _explode_windows(benchmark), _PASSAGE_KEY, "left_semi")
        .select("row_key")
        .distinct(),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, the ``spans`` that match the benchmark, and their ``item_ids``.

    ``benchmark`` has columns ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, or
    the whole item if it is shorter. Spans are the merged half-open ranges of word indices covered by matching windows.
    Item ids are returned as sorted strings. Lookup tables are built from ``shard_bytes`` of items at a time and use at
    most ``memory_bytes`` per task; neither setting affects the result.
    """
    profile = _profile_benchmark(benchmark, window_words, shard_bytes, memory_bytes)
    texts = docs.select(F.col("doc_id").cast("long"), utf8_of().alias("text"))
    return (
        _find_hits_by_broadcast if profile.fits_in(memory_bytes) else _find_hits_by_join
    )(texts, profile)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Drop the rows that contain any benchmark window.

    If the lookup tables fit in memory, rows are filtered in one pass. Otherwise they are read again after the search.
    """
    profile = _profile_benchmark(benchmark, window_words, shard_bytes, memory_bytes)
    return (
        _decontaminate_by_broadcast
        if profile.fits_in(memory_bytes)
        else _decontaminate_by_join
    )(docs, profile)
