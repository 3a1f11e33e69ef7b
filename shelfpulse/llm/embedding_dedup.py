"""Near-duplicate embedding detection with an IVF-PQ index and exact cosine similarity verification.

The :mod:`quantizer` is fitted on a bounded sample, and every distinct vector is then indexed. Each vector is sent as a
query to the inverted lists it probes. There, table lookups on the members' PQ codes select a few candidates, whose
cosines are computed in double precision. A link found from both ends is counted only by the end with the smaller key.

Large clusters stay cheap, and the full edge list is never materialized. Identical vectors are deduplicated first. When
many vectors form a dense core around a list's centroid, their exact cosines to it prove that they are all linked, so
they are counted without pairwise comparison. Any other large list is searched in tiles of bounded size, each of which
returns per-vector link counts and a spanning forest.

A table may mix dimensions, and each vector is compared with all vectors of the same dimension. Each dimension has its
own index. Indexes for rare dimensions, whose vectors fit in one tile, are built and searched in parallel in one job.

A vector has no links if it is null or zero, or has a null or non-finite component. Every input row produces an output
row. Repeated rows are treated as exact duplicates, null ids sort last, and other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import Batches, spanning_forest
from shelfpulse.llm.quantizer import (
    SAMPLE_PER_LIST,
    CALIBRATION_PAIRS,
    Quantizer,
    split_into_chunks,
)
from shelfpulse.llm.rows import with_row_key, without
from shelfpulse.llm.vectors import (
    embedding_of,
    is_bounded,
    length_counts,
    matrix,
    rebatch_by_length,
    matrix_to_list_array,
    normalize_rows,
)
from shelfpulse.operators.components import connected_components
from shelfpulse.operators.joins import lookup_join
from shelfpulse.workspace import Scratch

MIN_COSINE = 0.95

_INDEX_FIELDS = (
    "home int, probes array<int>, central boolean, code array<tinyint>, error float"
)
_LINKS_SCHEMA = "row_key long, links long, root long"
_INDEX_BATCH_SIZE = 1 << 20
_BRUTE_FORCE_THRESHOLD = 4096
_MIN_SAMPLES_PER_LIST = 8
_OVERSIZE_FACTOR = 4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index. Only a ``recall`` below 1 can cause missed links.

    ``recall`` is measured on calibration pairs that barely meet the similarity threshold; closer pairs have higher
    recall. At 1, enough lists are probed to guarantee that every link is found. ``sample_components`` caps the vector
    components in the training sample, and therefore in the broadcast quantizer. A tile holds up to about
    ``tile_components`` components each for members and queries. If a list's core has more than ``crowd`` vectors, their
    links are counted without pairwise comparison.
    """

    recall: float = 0.999
    sample_components: int = 1 << 23
    tile_components: int = 1 << 21
    crowd: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.recall <= 1
            or min(self.sample_components, self.tile_components, self.crowd) < 1
        ):
            raise ValueError(
                "recall must be above 0 and at most 1, and all sizes at least 1"
            )


def _vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as float64, each scaled by a power of two to avoid overflow or underflow when squared."""
    vectors = matrix(rows["embedding"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _fit_quantizer(
    distinct_df: DataFrame,
    num_vectors: int,
    dimension: int,
    min_cosine: float,
    settings: IndexSettings,
) -> Quantizer:
    """Fit a quantizer on a sample, targeting ``2 * sqrt(num_vectors)`` lists to balance assignment and search costs."""
    num_lists = math.ceil(2 * math.sqrt(num_vectors))
    sample_size = min(
        SAMPLE_PER_LIST * num_lists + CALIBRATION_PAIRS,
        math.ceil(settings.sample_components / dimension),
    )
    hash_bucket = F.pmod(F.xxhash64("row_key"), F.lit(num_vectors))
    sample = (
        distinct_df.filter(hash_bucket < sample_size + CALIBRATION_PAIRS)
        .orderBy(hash_bucket, "row_key")
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    num_lists = min(num_lists, math.ceil(len(sample) / _MIN_SAMPLES_PER_LIST))
    return Quantizer.fit(
        normalize_rows(_vectors(sample))[0], num_lists, min_cosine, settings.recall
    )


def _index_batch(batch: pa.RecordBatch, quantizer: Quantizer) -> pa.RecordBatch:
    unit_vectors, _ = normalize_rows(_vectors(batch))
    list_ids, probes = quantizer.assign(unit_vectors)
    codes, errors = quantizer.encode(unit_vectors, list_ids)
    index_columns = {
        "home": pa.array(list_ids, pa.int32()),
        "probes": pa.array(probes).cast(pa.list_(pa.int32())),
        "central": quantizer.is_central(unit_vectors, list_ids),
        "code": matrix_to_list_array(codes.view(np.int8)),
        "error": errors,
    }
    return pa.record_batch(
        [*batch.columns, *index_columns.values()], [*batch.column_names, *index_columns]
    )


def _build_index(distinct_df: DataFrame, broadcast_quantizer: Broadcast) -> DataFrame:
    def index_partition(batches: Batches) -> Batches:
        quantizer = Quantizer(*broadcast_quantizer.value)
        return (
            _index_batch(batch, quantizer)
            for batch in rebatch_by_length(batches, _INDEX_BATCH_SIZE)
        )

    return distinct_df.mapInArrow(
        index_partition, f"{distinct_df.schema.toDDL()}, {_INDEX_FIELDS}"
    )


def _find_dense_cores(index: DataFrame, size_threshold: int) -> DataFrame:
    """Return the row count and minimum key of each list core with more than ``size_threshold`` distinct vectors."""
    aggregates = (
        F.count("*").alias("vectors"),
        F.sum("copies").alias("core_rows"),
        F.min("row_key").alias("core_key"),
    )
    return (
        index.filter("central")
        .groupBy("home", "central")
        .agg(*aggregates)
        .filter(F.col("vectors") > size_threshold)
        .drop("vectors")
    )


def _replicate_to_tiles(
    index: DataFrame, members_per_tile: int, queries_per_tile: int, scratch: Scratch
) -> DataFrame:
    """Replicate each vector to every ``list`` and ``tile`` that needs it, flagged ``is_member``, ``is_query`` or both.

    A list's tiles form a grid, with one row per hash bucket of members and one column per hash bucket of queries.
    """
    queries = index.withColumn(
        "probes", F.expr("if(core_key IS NULL, probes, array_remove(probes, home))")
    )
    assignments = queries.withColumn(
        "list", F.explode(F.array_union("probes", F.array("home")))
    )
    assignments = assignments.selectExpr(
        "*", "list = home AS is_member", "array_contains(probes, list) AS is_query"
    )
    height = F.ceil(F.count_if("is_member") / members_per_tile)
    width = F.ceil(F.count_if("is_query") / queries_per_tile)
    shuffle_rows = F.count_if("is_member") * width + F.count_if("is_query") * height
    grids = scratch.store(
        assignments.groupBy("list").agg(
            height.alias("height"), width.alias("width"), shuffle_rows.alias("sent")
        )
    )
    num_partitions = math.ceil(
        (grids.agg(F.sum("sent")).first()[0] or 0) / (4 * queries_per_tile)
    )

    grid_positions = assignments.join(
        F.broadcast(grids.filter("sent > 0")), "list"
    ).selectExpr(
        "*",
        "pmod(xxhash64(row_key), height) * width AS row_start",
        "pmod(xxhash64(row_key), width) AS column",
    )
    member_tiles_sql = (
        "if(is_member, sequence(row_start, row_start + width - 1), array())"
    )
    query_tiles_sql = (
        "if(is_query, sequence(column, height * width - 1, width), array())"
    )
    tiled = grid_positions.selectExpr(
        "*", f"explode(array_union({member_tiles_sql}, {query_tiles_sql})) AS tile"
    ).selectExpr(
        *("list", "tile", "row_key", "copies", "embedding", "home"),
        *(
            f"if(is_member, {name}, NULL) AS {name}"
            for name in ("probes", "code", "error")
        ),
        "is_member AND tile - tile % width = row_start AS is_member",
        "is_query AND tile % width = column AS is_query",
    )
    return tiled.repartition(
        max(num_partitions, index.sparkSession.sparkContext.defaultParallelism),
        "list",
        "tile",
    )


def _cosine_similarities(
    vectors: np.ndarray, norms: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine of each row pair. One matrix product over the rows involved suits both few and many pairs."""
    (rows, row_inverse), (columns, column_inverse) = (
        np.unique(side, return_inverse=True) for side in (left, right)
    )
    return (vectors[rows] @ vectors[columns].T)[row_inverse, column_inverse] / (
        norms[left] * norms[right]
    )


def _find_tile_links(tile: pa.Table, quantizer: Quantizer) -> pa.Table:
    """Return the linked row count and spanning tree ``root`` for each vector that has links in this tile."""
    keys, copies, list_ids = (
        tile[name].to_numpy() for name in ("row_key", "copies", "home")
    )
    members, queries = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_member", "is_query")
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = keys.copy()
    forest = (members[:0], members[:0])
    if len(members):
        vectors = _vectors(tile)
        member_entries = tile.select(["probes", "code", "error"]).take(members)
        unit_vectors, norms = normalize_rows(vectors)
        codes = matrix(member_entries["code"]).view(np.uint8)
        errors = member_entries["error"].to_numpy()
        probe_keys = (
            pc.list_parent_indices(member_entries["probes"]).to_numpy() << 32
            | pc.list_flatten(member_entries["probes"]).to_numpy()
        )
        for query_chunk in split_into_chunks(queries, len(members)):
            member_pos, query_pos = np.nonzero(
                quantizer.candidates(
                    unit_vectors[query_chunk], list_ids[members[0]], codes, errors
                )
            )
            member_idx = members[member_pos]
            query_idx = query_chunk[query_pos]
            is_canonical = (keys[query_idx] < keys[member_idx]) | ~np.isin(
                member_pos << 32 | list_ids[query_idx], probe_keys
            )
            member_idx = member_idx[is_canonical]
            query_idx = query_idx[is_canonical]
            is_linked = (
                _cosine_similarities(vectors, norms, member_idx, query_idx)
                >= quantizer.min_cosine
            )
            member_idx = member_idx[is_linked]
            query_idx = query_idx[is_linked]
            np.add.at(link_counts, member_idx, copies[query_idx])
            np.add.at(link_counts, query_idx, copies[member_idx])
            forest = spanning_forest(
                np.append(forest[0], member_idx), np.append(forest[1], query_idx)
            )
    roots[forest[0]] = keys[forest[1]]
    return pa.table({"row_key": keys, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _find_links_by_index(
    distinct_df: DataFrame,
    dimension: int,
    num_vectors: int,
    min_cosine: float,
    settings: IndexSettings,
) -> DataFrame:
    """Find links among the vectors of one dimension using a distributed index."""
    distinct_df = distinct_df.filter(F.size("embedding") == dimension)
    scratch = Scratch(distinct_df.sparkSession, "vector-index")
    quantizer = _fit_quantizer(
        distinct_df, num_vectors, dimension, min_cosine, settings
    )
    broadcast_quantizer = distinct_df.sparkSession.sparkContext.broadcast(
        tuple(quantizer)
    )
    stored_index = scratch.store(_build_index(distinct_df, broadcast_quantizer))
    # Safe to broadcast: the core and grid tables have at most one row per list, so fewer rows than the sample.
    cores = scratch.store(_find_dense_cores(stored_index, settings.crowd))
    index = stored_index.join(F.broadcast(cores), ["home", "central"], "left")

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, Quantizer(*broadcast_quantizer.value))

    # Split lists that are far larger than average even if they fit in one tile, to avoid straggler tasks.
    tile_capacity = math.ceil(settings.tile_components / dimension)
    members_per_tile = min(
        tile_capacity,
        max(settings.crowd, _OVERSIZE_FACTOR * num_vectors // len(quantizer.centroids)),
    )
    tiles = _replicate_to_tiles(
        index, members_per_tile, tile_capacity, scratch
    ).groupBy("list", "tile")
    core_links = index.filter("core_key IS NOT NULL").selectExpr(
        "row_key", "core_rows - copies", "core_key"
    )
    links = scratch.store(
        tiles.applyInArrow(search_tile, _LINKS_SCHEMA).union(core_links)
    )
    scratch.discard(stored_index, cores)
    broadcast_quantizer.destroy()
    return links


def _find_links_by_brute_force(
    distinct_df: DataFrame, dimensions: list[int], min_cosine: float
) -> DataFrame:
    """Find links within each of ``dimensions``, using a single list per dimension so that none can be missed."""

    def search_group(rows: pa.Table) -> pa.Table:
        [batch] = rows.sort_by("row_key").combine_chunks().to_batches()
        quantizer = Quantizer.fit(
            normalize_rows(_vectors(batch))[0], 1, min_cosine, recall=1
        )
        tile = pa.table(_index_batch(batch, quantizer))
        all_true = pa.repeat(True, len(batch))
        return _find_tile_links(
            tile.append_column("is_member", all_true).append_column(
                "is_query", all_true
            ),
            quantizer,
        )

    rare_vectors = distinct_df.withColumn("length", F.size("embedding")).filter(
        F.col("length").isin(dimensions)
    )
    return Scratch(distinct_df.sparkSession, "rare-vectors").store(
        rare_vectors.groupBy("length").applyInArrow(search_group, _LINKS_SCHEMA)
    )


def _find_links(
    distinct_df: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return partial ``links`` counts to sum per distinct vector, with ``root`` edges that span its component."""
    counts = dict(length_counts(distinct_df).filter("vectors > 1").collect())
    most_common_dimension = max(sorted(counts), key=counts.get, default=None)
    link_dfs = []
    rare_dimensions = []
    for dimension, count in counts.items():
        if dimension != most_common_dimension and count <= min(
            _BRUTE_FORCE_THRESHOLD, settings.tile_components / dimension
        ):
            rare_dimensions.append(dimension)
        else:
            link_dfs.append(
                _find_links_by_index(
                    distinct_df, dimension, count, min_cosine, settings
                )
            )
    if rare_dimensions:
        link_dfs.append(
            _find_links_by_brute_force(distinct_df, rare_dimensions, min_cosine)
        )
    return reduce(
        DataFrame.union,
        link_dfs,
        distinct_df.selectExpr("row_key", "0L AS links", "row_key AS root").limit(0),
    )


def _embedding_hash() -> Column:
    """Return a 128-bit join key that matches rows to their deduplicated vector without shuffling the embeddings."""
    return F.struct(
        F.xxhash64("embedding").alias("forward"),
        F.xxhash64(F.reverse("embedding")).alias("backward"),
    )


def _assign_components(
    df: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    df = df.select("row_key", "vec_id", embedding_of(df))
    is_valid = is_bounded() & F.exists("embedding", lambda component: component != 0)
    aggregates = (
        F.min("row_key").alias("row_key"),
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
    )
    distinct_df = Scratch(df.sparkSession, "vectors").store(
        df.filter(is_valid).groupBy("embedding").agg(*aggregates)
    )

    links = _find_links(
        distinct_df.select("row_key", "copies", "embedding"), min_cosine, settings
    )
    roots = connected_components(links, "row_key", "root").withColumnRenamed(
        "node", "row_key"
    )
    link_counts = (
        links.groupBy("row_key")
        .agg(F.sum("links").alias("links"))
        .join(roots, "row_key", "left")
    )
    component_lookup = (
        distinct_df.select("row_key", "copies", _embedding_hash().alias("digest"))
        .join(link_counts, "row_key", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(root, row_key) AS root",
        )
    )
    component_lookup = lookup_join(
        component_lookup,
        distinct_df.selectExpr("row_key AS root", "vec_id AS root_id"),
        "root",
    )
    joined = lookup_join(
        df.select(
            "row_key", "vec_id", F.when(is_valid, _embedding_hash()).alias("digest")
        ),
        component_lookup,
        "digest",
    )
    return joined.selectExpr(
        "row_key",
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root_id, vec_id) AS component_id",
        "coalesce(root = row_key, true) AS kept",
    )


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row. ``n_links`` counts the other rows found
    with a cosine similarity of at least ``min_cosine``. ``component_id`` is the smallest id in the component, and
    ``kept`` marks one row with that id in each component.
    """
    return _assign_components(
        with_row_key(vectors, "vec_id", "embedding"), min_cosine, settings
    ).drop("row_key")


def drop_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return the rows that :func:`embedding_components` marks as ``kept``, with all their columns."""
    keyed_df = with_row_key(vectors, "vec_id", "embedding")
    return without(
        keyed_df, _assign_components(keyed_df, min_cosine, settings).filter("NOT kept")
    )
