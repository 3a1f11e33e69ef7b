"""Near-duplicate document detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment differs
in at most one bit. Each segment value is therefore indexed once per bit, with that bit as a wildcard, and an equi-join
on these variants generates the candidate pairs. See Zhang et al., "HmSearch" (SSDBM 2013).

Three optimizations keep large duplicate clusters cheap. Identical fingerprints are deduplicated first. The index
holds distinct segment values, so no variant is shared by more than two rows. Finally, candidate fingerprints are
verified in tiles of bounded size, emitting a spanning forest instead of every matching pair.

A text with no words has fingerprint 0 and is matched like any other. Repeated rows are treated as exact duplicates.
A null ``doc_id`` sorts last.
"""

from __future__ import annotations

from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfpulse.llm.batches import (
    Batches,
    rebatch_by_bytes,
    concat_ranges,
    spanning_forest,
    slice_by_weight,
)
from shelfpulse.llm.rows import with_row_key, utf8_of, without
from shelfpulse.operators.components import connected_components
from shelfpulse.operators.joins import lookup_join
from shelfpulse.workspace import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_FINGERPRINTS = 512

_CELL_KEYS = ("segment", "value")
_VOTE_BATCH_SIZE = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 20


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def _compute_fingerprints(keyed_df: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", 4 << 20):
            fingerprints = [
                _compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = keyed_df.select("row_key", "doc_id", utf8_of().alias("text"))
    return texts.mapInArrow(hash_texts, "row_key long, doc_id long, fingerprint long")


def _segment_values(bounds: list[int]) -> Column:
    """Return an array of the fingerprint's segments, each unshifted and with all other bits masked out."""
    masks = (
        F.shiftleft(F.shiftrightunsigned(F.lit(-1).cast("long"), 64 - b + a), a)
        for a, b in pairwise(bounds)
    )
    return F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a DataFrame that grows with the corpus is never broadcast.

    Spark estimates size from the compressed files and does not account for rows added by an explode.
    """
    return df.hint("merge")


def _cell_pairs(cells: DataFrame, bounds: list[int]) -> DataFrame:
    """Return cell pairs whose values differ in at most one bit. A cell groups fingerprints by one segment value."""
    offsets = F.lit(bounds)
    wildcard = F.explode(
        F.sequence(offsets[F.col("segment")], offsets[F.col("segment") + 1] - 1)
    )
    variants = cells.select(*_CELL_KEYS, "tiles", wildcard.alias("wildcard"))
    variants = variants.withColumn(
        "signature", F.expr("value & ~shiftleft(1L, wildcard)")
    )
    other_cols = [
        F.col("value").alias("other_value"),
        F.col("tiles").alias("other_tiles"),
    ]
    bit_is_set = F.col("value") != F.col("signature")
    with_bit = _with_shuffle_hint(
        variants.filter(bit_is_set).select("wildcard", "signature", *other_cols)
    )
    one_bit_pairs = (
        variants.filter(~bit_is_set)
        .join(with_bit, ["wildcard", "signature"])
        .drop("wildcard", "signature")
    )
    return one_bit_pairs.unionByName(
        cells.filter("members > 1").select(*_CELL_KEYS, "tiles", *other_cols)
    )


def _verify_candidate_pairs(tile_pairs: DataFrame, max_distance: int) -> DataFrame:
    def verify(batches: Batches) -> Batches:
        for batch in batches:
            n_left, n_right = (
                batch[side].value_lengths().to_numpy().astype(np.int64)
                for side in ("left", "right")
            )
            for rows in slice_by_weight(n_left * n_right, _COMPARISON_BATCH_SIZE):
                right_counts = np.repeat(n_right[rows], n_left[rows])
                right_offsets = np.repeat(
                    np.cumsum(n_right[rows]) - n_right[rows], n_left[rows]
                )
                left = np.repeat(batch["left"][rows].flatten().to_numpy(), right_counts)
                right = (
                    batch["right"][rows]
                    .flatten()
                    .to_numpy()[concat_ranges(right_offsets, right_counts)]
                )
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield pa.record_batch(
                    list(spanning_forest(left[is_match], right[is_match])),
                    ["left", "right"],
                )

    return tile_pairs.select("left", "right").mapInArrow(
        verify, "left long, right long"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_fingerprints: int = TILE_FINGERPRINTS,
) -> DataFrame:
    """Cluster distinct ``fingerprint`` values and map each to its cluster's minimum, ``root``. Roots are omitted."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    n_segments = max_distance // 2 + 1
    bounds = [64 * k // n_segments for k in range(n_segments + 1)]
    scratch = Scratch(fingerprints.sparkSession, "simhash-index")

    members = fingerprints.select(
        "fingerprint", F.posexplode(_segment_values(bounds)).alias(*_CELL_KEYS)
    )
    size_aggs = F.count("*").alias("members"), F.ceil(
        F.count("*") / tile_fingerprints
    ).alias("tiles")
    cells = scratch.store(members.groupBy(*_CELL_KEYS).agg(*size_aggs))
    tile = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1))).alias(
        "tile"
    )
    tiles = lookup_join(members, cells.filter("tiles > 1"), _CELL_KEYS).groupBy(
        *_CELL_KEYS, tile
    )
    tiles = scratch.store(tiles.agg(F.collect_list("fingerprint").alias("left")))

    other_tiles = _with_shuffle_hint(
        tiles.toDF("segment", "other_value", "other_tile", "right")
    )
    pairs = _cell_pairs(cells, bounds).withColumn(
        "tile", F.expr("explode(sequence(0, tiles - 1))")
    )
    pairs = lookup_join(
        pairs, _with_shuffle_hint(tiles), [*_CELL_KEYS, "tile"], "inner"
    )
    pairs = pairs.selectExpr(
        "*",
        "explode(sequence(if(value = other_value, tile, 0), other_tiles - 1)) AS other_tile",
    )
    pairs = lookup_join(
        pairs, other_tiles, ["segment", "other_value", "other_tile"], "inner"
    )
    components = connected_components(
        _verify_candidate_pairs(pairs, max_distance), "left", "right"
    )
    scratch.discard(cells, tiles)
    return components.withColumnRenamed("node", "fingerprint")


def _assign_components(
    keyed_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    scratch = Scratch(keyed_df.sparkSession, "simhash")
    fingerprints = scratch.store(_compute_fingerprints(keyed_df, shingle_words))
    min_aggs = F.min("row_key").alias("first_key"), F.min("doc_id").alias(
        "component_id"
    )
    distinct = scratch.store(fingerprints.groupBy("fingerprint").agg(*min_aggs))
    clustered = lookup_join(
        distinct,
        _with_shuffle_hint(cluster_fingerprints(distinct, max_distance)),
        "fingerprint",
    )
    clustered = scratch.store(
        clustered.withColumn("root", F.coalesce("root", "fingerprint")),
        replacing=distinct,
    )
    canonical_ids = clustered.groupBy("root").agg(
        *(F.min(name).alias(name) for name in ("first_key", "component_id"))
    )
    components = lookup_join(
        clustered.select("fingerprint", "root"),
        _with_shuffle_hint(canonical_ids),
        "root",
    )
    return lookup_join(fingerprints, _with_shuffle_hint(components), "fingerprint")


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its component's smallest id).

    A-Z are lowercased and words are split on ASCII whitespace. Each fingerprint bit is a majority vote over the XXH64
    hashes of all shingles, including repeats; ties give 0. A text shorter than ``shingle_words`` forms one shingle.
    """
    components = _assign_components(
        with_row_key(docs, "doc_id", "text"), shingle_words, max_distance
    )
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the smallest ``doc_id`` per connected component."""
    keyed_df = with_row_key(docs, "doc_id", "text")
    return without(
        keyed_df,
        _assign_components(keyed_df, shingle_words, max_distance).filter(
            "row_key != first_key"
        ),
    )
