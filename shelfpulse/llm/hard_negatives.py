"""Hard negative mining: find rows with a different label that score close to, but safely below, an anchor's positives.

Components are scaled and floored to integers, and a row's score is its inner product with the anchor. Every row is
stored with a one-bit quantized code (:mod:`bit_codes`) that gives guaranteed bounds on the score. The rows with the
best estimates are scored first to set a pruning threshold. The others are scored only if their bounds reach that
threshold. The result is therefore exact; the savings depend on how well separated the top rows are from the rest.

Rows and anchors are each hash-partitioned into blocks of bounded size, and a task searches one block of rows for one
block of anchors. No vectors are broadcast, and neither frequent labels nor heavy duplication cause skew. Each task
emits only its top-k rows per anchor. Compute cost and shuffle volume grow with rows times anchors.

A table may mix dimensions, and each anchor is compared with all rows of the same dimension. A row is excluded if its
label is null, its vector is null or empty, or a component is null, non-finite or overflows 64 bits once scaled. A score
that overflows 64 bits is never selected. Ties are broken by ascending id, nulls last. Duplicate rows are treated as
separate rows, and other columns are ignored. An anchor without a positive or a negative produces no output row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.llm import bit_codes
from shelfpulse.llm.batches import Batches
from shelfpulse.llm.rows import with_row_key
from shelfpulse.llm.vectors import (
    embedding_of,
    is_bounded,
    length_counts,
    matrix,
    rebatch_by_length,
    matrix_to_list_array,
)
from shelfpulse.operators.joins import lookup_join
from shelfpulse.workspace import Scratch

POSITIVES = 5
NEGATIVES = 10
BAND_PERCENT = (30, 90)
SCALE = 256
BLOCK_COMPONENTS = 1 << 22

_FULL_SCORE_RANGE = [-(2**63) + 1, 2**63 - 1]
_CANDIDATES_PER_RESULT = 8
_ENCODE_BATCH_SIZE = 1 << 20
_MAX_TASKS = 1 << 15
_GRID_COLUMNS = ("first_tile", "row_parts", "anchor_parts")
_RESULT_COLUMNS = ("anchor_key", "band", "row_key", "score")


def _quantize_embeddings(rows: pa.Table | pa.RecordBatch, scale: int) -> np.ndarray:
    return np.floor(matrix(rows["embedding"]).astype(np.float64) * scale)


def _plan_tile_grids(rows: DataFrame, part_components: int) -> DataFrame:
    """Return the row and anchor block counts and the first tile id for each vector ``length`` that has anchors.

    Rows are split into more blocks than memory requires when that gives a length its share of the cluster's cores.
    """
    sizes = length_counts(rows, F.count_if("is_anchor").alias("anchors")).filter(
        "anchors > 0"
    )
    count_columns = "vectors", "anchors"
    row_parts, anchor_parts = (
        F.ceil(F.col(name) * F.col("length") / part_components)
        for name in count_columns
    )
    cost = F.expr("double(vectors) * anchors * length")
    cores = (
        cost
        / F.sum(cost).over(Window.partitionBy())
        * rows.sparkSession.sparkContext.defaultParallelism
    )
    block_counts = {
        "row_parts": F.greatest(row_parts, F.floor(F.round(cores) / anchor_parts)),
        "anchor_parts": anchor_parts,
    }
    num_tiles = F.col("row_parts") * F.col("anchor_parts")
    grids = sizes.withColumns(block_counts).withColumn(
        "first_tile", F.sum(num_tiles).over(Window.orderBy("length")) - num_tiles
    )
    return grids.select("length", *_GRID_COLUMNS)


def _add_binary_codes(rows: DataFrame, scale: int) -> DataFrame:
    def encode_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_length(batches, _ENCODE_BATCH_SIZE):
            bits, *code_stats = bit_codes.encode(_quantize_embeddings(batch, scale))
            columns = [
                *batch.columns,
                matrix_to_list_array(bits.view("<i8")),
                *code_stats,
            ]
            yield pa.record_batch(
                columns, [*batch.column_names, *bit_codes.BinaryCodes._fields]
            )

    return rows.mapInArrow(
        encode_partition,
        f"{rows.schema.toDDL()}, bits array<long>, alignment double, norm double",
    )


def _select_candidates(
    estimates: np.ndarray, max_scores: np.ndarray, count: int
) -> np.ndarray:
    """Select the ``count`` rows with estimates nearest each of ``max_scores``, as one candidate set for all bands."""
    estimates_below = estimates[estimates <= max_scores.min()]
    rows = np.flatnonzero(
        estimates
        >= (
            np.partition(estimates_below, -count)[-count]
            if len(estimates_below) > count
            else -np.inf
        )
    )
    if len(rows) <= count:
        return rows
    distances = np.abs(
        estimates[rows] - np.unique(np.minimum(max_scores, estimates.max()))[:, None]
    )
    return rows[np.unique(np.argpartition(distances, count)[:, :count])]


def _top_k_per_band(
    lower: np.ndarray,
    upper: np.ndarray,
    score_fn: Callable[[np.ndarray], np.ndarray],
    bands: np.ndarray,
    k: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the top ``k`` rows and their scores for each inclusive (min, max) score band."""
    min_scores, max_scores = bands.T

    def rank_rows(
        rows: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        scores = score_fn(rows)
        for threshold, max_score in zip(
            thresholds.tolist(), max_scores.tolist(), strict=True
        ):
            in_band = np.flatnonzero((scores >= threshold) & (scores <= max_score))
            top_k = in_band[np.argsort(-scores[in_band], kind="stable")[:k]]
            yield rows[top_k], scores[top_k].astype(np.int64)

    thresholds = min_scores.copy()
    candidates = _select_candidates(
        (lower + upper) / 2, max_scores, _CANDIDATES_PER_RESULT * k
    )
    for band, (_, scores) in enumerate(rank_rows(candidates, min_scores)):
        if len(scores) == k:
            thresholds[band] = scores[-1]
    may_qualify = (upper >= thresholds[:, None]) & (lower <= max_scores[:, None])
    return list(rank_rows(np.flatnonzero(may_qualify.any(axis=0)), thresholds))


class _SearchBlock:
    """A block of rows searched by one task, sorted by row key."""

    def __init__(self, rows: pa.Table, scale: int, max_anchor_norm: float) -> None:
        rows = rows.sort_by("row_key")
        self.keys = rows["row_key"].to_numpy()
        self.labels = rows["label"].combine_chunks().dictionary_encode()
        self._codes = (
            matrix(rows["bits"]).view("<u8"),
            rows["alignment"].to_numpy(),
            rows["norm"].to_numpy(),
        )
        score_bound = (1 + pc.max(rows["norm"]).as_py()) * (1 + max_anchor_norm)
        self._integer = (
            np.int32
            if score_bound < 2**30
            else np.int64 if score_bound < 2**62 else object
        )
        self._vectors = self._integers(_quantize_embeddings(rows, scale))

    def _integers(self, quantized: np.ndarray) -> np.ndarray:
        """Cast to the narrowest integer type in which no inner product overflows."""
        return quantized.astype(np.int64).astype(self._integer)

    def search(
        self,
        anchor: np.ndarray,
        direction: np.ndarray,
        norm: float,
        eligible_rows: np.ndarray,
        bands: np.ndarray,
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the keys and scores of the top ``k`` of ``eligible_rows`` for each band."""
        intervals = bit_codes.score_intervals(
            direction,
            norm,
            bit_codes.BinaryCodes(*(field[eligible_rows] for field in self._codes)),
        )
        anchor = self._integers(anchor)

        def score_rows(rows: np.ndarray) -> np.ndarray:
            return np.einsum(
                "ij,j->i", self._vectors.take(eligible_rows[rows], axis=0), anchor
            )

        return [
            (self.keys[eligible_rows[rows]], scores)
            for rows, scores in _top_k_per_band(*intervals, score_rows, bands, k)
        ]


def _search_tile(
    rows: pa.Table, anchors: pa.Table, same_label: bool, k: int, scale: int
) -> Iterator[np.ndarray]:
    """Yield the tile's top ``k`` matches per anchor and band, as arrays in ``_RESULT_COLUMNS`` order."""
    if not len(rows) or not len(anchors):
        return
    vectors = _quantize_embeddings(anchors, scale)
    directions, norms = bit_codes.rotate(vectors)
    block = _SearchBlock(rows, scale, norms.max())
    row_labels = block.labels.indices.to_numpy()
    anchor_labels = (
        pc.index_in(anchors["label"], block.labels.dictionary).fill_null(-1).to_numpy()
    )
    anchor_keys = anchors["anchor_key"].to_numpy()
    anchor_bands = anchors["bands"].to_pylist()
    for key, label, bands, *anchor in zip(
        anchor_keys,
        anchor_labels,
        anchor_bands,
        vectors,
        directions,
        norms,
        strict=True,
    ):
        eligible_rows = np.flatnonzero(
            ((row_labels == label) == same_label) & (block.keys != key)
        )
        for band, (matched_keys, scores) in enumerate(
            block.search(*anchor, eligible_rows, np.array(bands), k)
        ):
            yield np.stack(np.broadcast_arrays(key, band, matched_keys, scores))


def _search(
    index: DataFrame,
    anchors: DataFrame,
    num_tiles: int,
    same_label: bool,
    k: int,
    scale: int,
) -> DataFrame:
    """Return the top ``k`` rows, with their ``rank``, for each anchor and each of its score ``bands``."""
    row_tiles_sql = "sequence(0L, anchor_parts - 1), n -> first_tile + pmod(xxhash64(row_key), row_parts) * anchor_parts + n"
    anchor_tiles_sql = "sequence(0L, row_parts - 1), n -> first_tile + n * anchor_parts + pmod(xxhash64(anchor_key), anchor_parts)"
    rows, anchors = (
        df.withColumn("tile", F.expr(f"explode(transform({tiles_sql}))"))
        .drop(*_GRID_COLUMNS)
        .withColumn("task", (F.col("tile") % _MAX_TASKS).cast("int"))
        .repartitionById(min(num_tiles, _MAX_TASKS), "task")
        .groupBy("task", "tile")
        for df, tiles_sql in ((index, row_tiles_sql), (anchors, anchor_tiles_sql))
    )

    def search_cogroup(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        results = [
            np.empty((len(_RESULT_COLUMNS), 0), np.int64),
            *_search_tile(rows, anchors, same_label, k, scale),
        ]
        return pa.table(list(np.hstack(results)), _RESULT_COLUMNS)

    matches = rows.cogroup(anchors).applyInArrow(
        search_cogroup, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    )
    rank_window = Window.partitionBy("anchor_key", "band").orderBy(
        F.desc("score"), "row_key"
    )
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band_percent: tuple[int, int] = BAND_PERCENT,
    scale: int = SCALE,
    part_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return triplets as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and the positive and negative scores.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. An anchor's positives are the top-scoring other rows with
    the same label. For each positive, the negatives are the top-scoring rows with other labels whose scores lie within
    ``band_percent`` of the positive's, inclusive. The upper bound excludes rows that are probably mislabelled positives.
    ``part_components`` is the approximate number of vector components a task holds for each of rows and anchors.
    """
    if (
        min(positives, negatives, scale, part_components) < 1
        or not 0 <= band_percent[0] <= band_percent[1] <= 100
    ):
        raise ValueError(
            "counts and scale must be at least 1, and band_percent must rise within 0 to 100"
        )
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    columns = ("embedding", "label", "is_anchor")
    rows = vectors.select(
        "vec_id",
        embedding_of(vectors),
        F.col("label").cast("string"),
        is_anchor.alias("is_anchor"),
    )
    rows = with_row_key(rows, "vec_id", *columns).filter(
        F.col("label").isNotNull() & is_bounded(2.0**63 / scale)
    )
    grids = scratch.store(_plan_tile_grids(rows, part_components))
    num_tiles = grids.agg(F.expr("sum(row_parts * anchor_parts)")).first()[0] or 1
    rows = rows.join(F.broadcast(grids), F.size("embedding") == F.col("length"))
    index = scratch.store(
        _add_binary_codes(
            rows.select("row_key", "vec_id", *columns, *_GRID_COLUMNS), scale
        ),
        replacing=grids,
    )
    anchors = index.filter("is_anchor").selectExpr(
        "row_key AS anchor_key", "vec_id", "embedding", "label", *_GRID_COLUMNS
    )
    anchors = scratch.store(anchors)
    search_index = index.drop("vec_id", "is_anchor")
    id_lookup = index.select("row_key", "vec_id")

    def find_top_k(role: str, anchors_with_bands: DataFrame, k: int) -> DataFrame:
        matches = lookup_join(
            _search(
                search_index,
                anchors_with_bands,
                num_tiles,
                role == "positive",
                k,
                scale,
            ),
            id_lookup,
            "row_key",
        )
        return matches.withColumnsRenamed(
            {"vec_id": f"{role}_id", "score": f"{role}_score"}
        ).drop("row_key")

    positive_pairs = scratch.store(
        find_top_k(
            "positive",
            anchors.withColumn("bands", F.array(F.lit(_FULL_SCORE_RANGE))),
            positives,
        )
    )
    low, high = (
        F.col("positive_score").cast("decimal(19, 0)") * percent / 100
        for percent in band_percent
    )
    band = F.struct(
        "rank", F.array(F.ceil(low), F.floor(high)).cast("array<long>").alias("ends")
    )
    bands = positive_pairs.groupBy("anchor_key").agg(
        F.sort_array(F.collect_list(band))["ends"].alias("bands")
    )
    triplets = find_top_k("negative", anchors.join(bands, "anchor_key"), negatives)
    triplets = triplets.join(
        positive_pairs.withColumn("band", F.col("rank") - 1).drop("rank"),
        ["anchor_key", "band"],
    )
    triplets = triplets.join(
        anchors.selectExpr("anchor_key", "vec_id AS anchor_id"), "anchor_key"
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
