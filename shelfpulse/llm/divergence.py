"""Measure the divergence between the term distributions of corpus sources, and find each source's distinctive terms.

Sources are compared within a language, on the terms that meet a minimum document frequency. Probabilities are
fixed-point: a term's smoothed relative frequency scaled by 10^9, plus one. Probabilities ``p`` and ``q`` contribute
``(p - q)^2 / q`` to the chi-square divergence. Both probabilities and contributions are rounded down and use integer
arithmetic, so results do not depend on partitioning.

Texts are read once, and counts are pre-aggregated per batch before any shuffle. Later stages work on one row per source
and term. Divergences are summed over tiles with a bounded number of terms and sources; terms absent from both sources
of a pair are accounted for in closed form. To find the distinctive terms, each partition computes its :mod:`skyband`,
the skybands are merged, and the remaining candidates are ranked exactly.

Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A null text, language or source is treated as
''. Duplicate rows count as separate documents, ids and other columns are ignored, and ties are broken by item in UTF-8
order. A source with no terms is compared like any other. If a language's vocabulary is empty, all its divergences are
0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.llm.batches import Batches, rebatch_by_bytes, run_starts
from shelfpulse.llm.rows import text_of, utf8_of
from shelfpulse.llm.skyband import group_boundaries, partition_skybands
from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.workspace import Scratch

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SMOOTHING = 1
TILE_ROWS = 1 << 16
TILE_SOURCES = 128

_PROBABILITY_SCALE = 10**9
_GROUP_KEY = ["lang", "source"]
_TILE_KEY = ["lang", "slice", "low_block", "high_block"]
_BATCH_BYTES = 16 << 20
_MERGED_ROWS = 1 << 20
# Lowercases A-Z and replaces non-letter ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


def _count_batch_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    docs = docs.sort_by([(name, "ascending") for name in _GROUP_KEY])
    bounds = group_boundaries(docs, _GROUP_KEY)
    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in docs["text"].to_pylist()],
        pa.binary(),
    )
    words = pc.ascii_split_whitespace(normalized.view(pa.string()))
    encoded_terms = words.flatten().dictionary_encode()
    term_doc_keys = (
        encoded_terms.indices.to_numpy().astype(np.int64) << 32
        | words.value_parent_indices().to_numpy()
    )
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    term_ids = term_doc_keys >> 32
    group_offsets = np.repeat(bounds[:-1], np.diff(bounds))[term_doc_keys & 0xFFFFFFFF]
    starts = run_starts(term_ids, group_offsets)
    counts = pa.record_batch(
        {
            **{name: docs[name].take(group_offsets[starts]) for name in _GROUP_KEY},
            "term": encoded_terms.dictionary.take(term_ids[starts]),
            "uses": np.add.reduceat(term_freqs, starts),
            "documents": np.diff(starts, append=len(term_doc_keys)),
        }
    )
    return counts.filter(pc.not_equal(counts["term"], ""))


def count_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Count each ``term`` per ``lang`` and ``source`` (``uses``) and per language (``lang_uses``).

    Terms in fewer than ``min_documents`` of a language's documents are dropped. ``leads`` flags the first row of each
    language and term.
    """

    def count_partition_terms(batches: Batches) -> Batches:
        return map(_count_batch_terms, rebatch_by_bytes(batches, "text", _BATCH_BYTES))

    texts = docs.select(
        *(text_of(name).alias(name) for name in _GROUP_KEY), utf8_of().alias("text")
    )
    counts = texts.mapInArrow(
        count_partition_terms,
        "lang string, source string, term string, uses long, documents long",
    )
    counts = counts.groupBy(*_GROUP_KEY, "term").agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents")
    )
    term_window = Window.partitionBy("lang", "term")
    counts = counts.withColumns(
        {
            "documents": F.sum("documents").over(term_window),
            "lang_uses": F.sum("uses").over(term_window),
            "leads": F.row_number().over(term_window.orderBy("source")) == 1,
        }
    )
    return counts.filter(F.col("documents") >= min_documents).drop("documents")


def _smoothed_probability(count_col: str, total_col: str, smoothing: int) -> Column:
    """Return the smoothed fixed-point probability, using decimals when scaling a very large count overflows 64 bits."""
    bigint_expr = f"try_multiply({count_col} + {smoothing}L, {_PROBABILITY_SCALE}L) div {total_col}"
    return F.expr(
        f"1 + coalesce({bigint_expr}, CAST({count_col} + {smoothing}L AS DECIMAL(19, 0)) * {_PROBABILITY_SCALE} div {total_col})"
    )


def _compute_source_stats(
    sources: DataFrame,
    counts: DataFrame,
    smoothing: int,
    cell_rows: int,
    cell_sources: int,
) -> DataFrame:
    """Compute each source's probability denominators, unseen-term probability and tile assignment."""
    aggregates = (
        F.sum("uses").alias("uses"),
        F.count_if("leads").alias("leads"),
        F.count("*").alias("terms"),
    )
    stats = sources.join(
        counts.groupBy(*_GROUP_KEY).agg(*aggregates), _GROUP_KEY, "left"
    ).fillna(0)
    lang_window = Window.partitionBy("lang")
    num_blocks = F.ceil(F.count("*").over(lang_window) / cell_sources)
    stats = stats.withColumns(
        {"vocabulary": F.sum("leads").over(lang_window), "blocks": num_blocks}
    )
    smoothing_mass = F.greatest(smoothing * F.col("vocabulary"), F.lit(1))
    stats = stats.withColumns(
        {
            "mass": F.col("uses") + smoothing_mass,
            "lang_mass": F.sum("uses").over(lang_window) + smoothing_mass,
            "block": F.pmod(F.xxhash64("source"), "blocks"),
        }
    )
    stats = stats.withColumn(
        "block_rows", F.sum("terms").over(Window.partitionBy("lang", "block"))
    )
    num_slices = F.greatest(
        F.ceil(F.max("block_rows").over(lang_window) / cell_rows), F.lit(1)
    )
    return stats.withColumns(
        {"slices": num_slices, "unused": _smoothed_probability("0", "mass", smoothing)}
    ).drop("uses", "leads")


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compute_tile_divergences(term_probs: pa.Table, sources: pa.Table) -> np.ndarray:
    """Compute one tile's contribution to the divergence of each source (row) from each reference source (column).

    The sum is initialized as if every term were unseen in both. It is then corrected for the reference source's terms
    and finally for the source's own, so the cost scales with the observed terms rather than the vocabulary size.
    """
    unseen_probs = sources["unused"].to_numpy()
    divergences = sources["vocabulary"][0].as_py() * _chi_square_term(
        unseen_probs[:, None], unseen_probs
    )
    source_indices = pc.index_in(
        term_probs["source"], sources["source"].combine_chunks()
    ).to_numpy()
    encoded_terms = term_probs["term"].combine_chunks().dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()
    p = term_probs["p"].to_numpy()
    p_unseen = unseen_probs[source_indices]
    for ref_index, q_unseen in enumerate(unseen_probs):
        ref_mask = source_indices == ref_index
        q_values, q_counts = np.unique(p[ref_mask], return_counts=True)
        divergences[:, ref_index] += (
            _chi_square_term(unseen_probs[:, None], q_values)
            - _chi_square_term(unseen_probs[:, None], q_unseen)
        ) @ q_counts
        q_by_term = np.full(len(encoded_terms.dictionary), q_unseen)
        q_by_term[term_ids[ref_mask]] = p[ref_mask]
        q = q_by_term.take(term_ids)
        np.add.at(
            divergences[:, ref_index],
            source_indices,
            _chi_square_term(p, q) - _chi_square_term(p_unseen, q),
        )
    return divergences


def _replicate_to_tiles(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Replicate each row once per source block that its own block is compared with."""
    replicated = df.withColumn("met", F.expr("explode(sequence(0, blocks - 1))"))
    block_pair = F.least("block", "met").alias("low_block"), F.greatest(
        "block", "met"
    ).alias("high_block")
    return replicated.select("lang", "slice", *block_pair, *columns)


def _compute_pair_divergences(
    term_probs: DataFrame, source_stats: DataFrame
) -> DataFrame:
    def compare_sources(term_probs: pa.Table, sources: pa.Table) -> pa.Table:
        blocks = sources["block"].to_numpy()
        is_diagonal_tile = sources["low_block"][0] == sources["high_block"][0]
        source_indices, ref_indices = np.nonzero(
            ~np.eye(len(blocks), dtype=bool)
            if is_diagonal_tile
            else blocks[:, None] != blocks
        )
        divergences = _compute_tile_divergences(term_probs, sources)[
            source_indices, ref_indices
        ]
        pairs = (
            sources.select(_GROUP_KEY)
            .take(source_indices)
            .append_column("item", sources["source"].take(ref_indices))
        )
        return pairs.append_column("value", pa.array(divergences))

    term_probs = _replicate_to_tiles(
        term_probs.withColumn("slice", F.pmod(F.xxhash64("term"), "slices")),
        "source",
        "term",
        "p",
    )
    first_slice_vocab_size = F.expr("if(slice = 0, vocabulary, 0) AS vocabulary")
    sources = source_stats.withColumn(
        "slice", F.expr("explode(sequence(0, slices - 1))")
    )
    sources = _replicate_to_tiles(
        sources, "source", "block", "unused", first_slice_vocab_size
    )
    tiles = (
        term_probs.toDF(*term_probs.columns)
        .groupBy(*_TILE_KEY)
        .cogroup(sources.toDF(*sources.columns).groupBy(*_TILE_KEY))
    )
    partial_sums = tiles.applyInArrow(
        compare_sources, "lang string, source string, item string, value long"
    )
    return partial_sums.groupBy(*_GROUP_KEY, "item").agg(F.sum("value").alias("value"))


def _compute_term_scores(term_probs: DataFrame, top_terms: int) -> DataFrame:
    """Compute chi-square scores for the overrepresented terms in each source's skyband.

    Groups with very many terms are salted and merged in several parts, which only leaves a few more candidates to rank.
    """
    salt = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / _MERGED_ROWS)).alias(
        "merged_part"
    )
    overrepresented = term_probs.filter("p > q").select(
        *_GROUP_KEY, salt, "term", "uses", "lang_uses", "p", "q"
    )
    local_skybands = partition_skybands(overrepresented, _GROUP_KEY, top_terms)
    merged_skybands = partition_skybands(
        local_skybands.repartition(*_GROUP_KEY, "merged_part"), _GROUP_KEY, top_terms
    )
    return merged_skybands.selectExpr(
        *_GROUP_KEY, "term AS item", "(p - q) * (p - q) div q AS value"
    )


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *_GROUP_KEY, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    smoothing: int = SMOOTHING,
    cell_rows: int = TILE_ROWS,
    cell_sources: int = TILE_SOURCES,
) -> DataFrame:
    """Report pairwise source divergences and each source's most distinctive terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by descending value per source and part).
    In ``pair`` rows, the items are all other sources of the language, and the value is the divergence from each. In
    ``term`` rows, they are the source's ``top_terms`` observed terms most overrepresented relative to the language.
    A language's vocabulary is the terms in at least ``min_documents`` of its documents, and ``smoothing`` is added to
    every count. ``cell_rows`` and ``cell_sources`` control the tile size and do not affect the result.
    """
    if min(top_terms, smoothing, cell_rows, cell_sources) < 1:
        raise ValueError(
            "top_terms, smoothing and the sizes of a cell must be at least 1"
        )
    scratch = Scratch(docs.sparkSession, "source-audit")
    counts = scratch.store(count_terms(docs, min_documents))
    sources = docs.select(
        *(text_of(name).alias(name) for name in _GROUP_KEY)
    ).distinct()
    source_stats = scratch.store(
        _compute_source_stats(sources, counts, smoothing, cell_rows, cell_sources)
    )
    term_probs = lookup_join(
        counts, broadcast_if_small(source_stats), _GROUP_KEY, "inner"
    ).withColumns(
        {
            "p": _smoothed_probability("uses", "mass", smoothing),
            "q": _smoothed_probability("lang_uses", "lang_mass", smoothing),
        }
    )
    distinctive_terms = _rank_values(
        _compute_term_scores(term_probs, top_terms), "term"
    ).filter(F.col("rank") <= top_terms)
    return _rank_values(
        _compute_pair_divergences(term_probs, source_stats), "pair"
    ).unionByName(distinctive_terms)
