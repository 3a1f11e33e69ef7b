"""Test similarity edges and connected components against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfpulse.llm.embedding_dedup import (
    IndexSettings,
    drop_similar_vectors,
    embedding_components,
)
from shelfpulse.llm.quantizer import Quantizer
from shelfpulse.llm.queries import embedding_groups, read_table
from shelfpulse.llm.vectors import normalize_rows
from tests.llm.support import embeddings
from tests.support import assert_same_rows


def random_unit_vectors(seed: int, count: int, dimension: int) -> np.ndarray:
    return normalize_rows(np.random.default_rng(seed).normal(size=(count, dimension)))[
        0
    ]


def rotate_to_cosines(
    unit_vectors: np.ndarray, cosines: np.ndarray | float, seed: int
) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    directions = random_unit_vectors(seed, *unit_vectors.shape)
    directions, _ = normalize_rows(
        directions
        - (directions * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * directions


def brute_force(vectors: np.ndarray) -> list[tuple]:
    unit_vectors, _ = normalize_rows(vectors.astype(np.float32).astype(np.float64))
    neighbours, roots = [
        np.flatnonzero(unit_vectors @ vector >= 0.95) for vector in unit_vectors
    ], np.arange(len(unit_vectors))
    while (
        roots
        != (min_roots := np.array([roots[indices].min() for indices in neighbours]))
    ).any():
        roots = min_roots
    return [
        (n, len(neighbours[n]) - 1, root, n == root)
        for n, root in enumerate(roots.tolist())
    ]


def components(spark, vectors: np.ndarray, **settings) -> list:
    df = embeddings(
        spark, [(n, vector, n % 3) for n, vector in enumerate(vectors.tolist())]
    )
    return sorted(
        embedding_components(df, settings=IndexSettings(**settings)).collect()
    )


@pytest.mark.parametrize("dimension", [4, 43])
@pytest.mark.parametrize(
    "settings", [{}, {"tile_components": 600, "crowd": 10, "sample_components": 4000}]
)
def test_full_recall_matches_brute_force_regardless_of_partitioning(
    spark, dimension, settings
):
    chain = [random_unit_vectors(1, 100, dimension)]
    for step in range(2, 5):
        chain.append(
            rotate_to_cosines(chain[-1], np.linspace(0.93, 0.97, 100)[:, None], step)
        )
    cluster = rotate_to_cosines(
        np.repeat(chain[0][:1], 200, axis=0), np.linspace(0.94, 1, 200)[:, None], 5
    )
    vectors = np.random.default_rng(1).permutation(
        np.vstack([*chain, cluster, cluster[::9], cluster[::9], 3 * chain[1][:9]])
    )
    assert_same_rows(
        components(spark, vectors, recall=1, **settings), brute_force(vectors)
    )


def test_default_probes_have_high_recall_and_no_false_positives_near_threshold(spark):
    originals = random_unit_vectors(1, 3000, 64)
    vectors = np.vstack(
        [
            originals,
            rotate_to_cosines(originals[:2000], 0.9501, 2),
            rotate_to_cosines(originals[2000:], 0.9499, 3),
        ]
    )
    actual, expected = (
        np.array([row[1] for row in rows])
        for rows in (components(spark, vectors), brute_force(vectors))
    )
    assert (
        expected.sum() == 4000
        and (actual <= expected).all()
        and actual.sum() >= 0.99 * expected.sum()
    )


def test_quantizer_probes_few_lists_and_prunes_most_candidates():
    unit_vectors = random_unit_vectors(1, 20_000, 64)
    quantizer = Quantizer.fit(unit_vectors, 280, 0.95, 0.999)
    list_ids, probes = quantizer.assign(unit_vectors)
    assert np.mean([*map(len, probes)]) < 10
    members = unit_vectors[list_ids == 0]
    codes = quantizer.encode(members, list_ids[list_ids == 0])
    assert quantizer.candidates(members, 0, *codes).mean() < 0.05
    assert (
        quantizer.candidates(rotate_to_cosines(members, 0.95, 2), 0, *codes)
        .diagonal()
        .all()
    )


def test_handles_skew_from_near_and_exact_duplicates(spark, as_on_a_cluster):
    originals = random_unit_vectors(1, 20_000, 32)
    near_dups = rotate_to_cosines(np.repeat(originals[:1], 20_000, axis=0), 0.995, 2)
    exact_dups = np.repeat(originals[1:2], 20_000, axis=0)
    expected = [(n, 20_000 if n < 2 else 0, n, True) for n in range(20_000)]
    expected += [(n, 20_000, n // 20_000 - 1, False) for n in range(20_000, 60_000)]
    assert components(spark, np.vstack([originals, near_dups, exact_dups])) == expected


@pytest.mark.parametrize("tile_components", [1 << 21, 2000])
def test_vectors_are_matched_within_same_dimension(spark, tile_components):
    dimension_groups = [np.array([[2.0], [-1.0], [3.0], [2.0]]), np.ones((2, 500))]
    for dimension, count in {
        16: 120,
        48: 60,
        2: 9,
        **dict.fromkeys(range(20, 40), 4),
    }.items():
        originals = random_unit_vectors(dimension, count, dimension)
        near_dups = rotate_to_cosines(
            originals, np.linspace(0.93, 0.98, count)[:, None], 100
        )
        dimension_groups.append(np.vstack([originals, near_dups, originals[:1]]))
    rows, expected = [], []
    for id_offset, vectors in zip(
        range(0, 10**6, 1000), dimension_groups, strict=False
    ):
        rows += [
            (id_offset + n, vector, 0) for n, vector in enumerate(vectors.tolist())
        ]
        expected += [
            (id_offset + n, degree, id_offset + root, is_root)
            for n, degree, root, is_root in brute_force(vectors)
        ]
    mixed_df = embeddings(spark, sorted(rows, key=lambda row: row[0] % 1000))
    result_df = embedding_components(
        mixed_df, settings=IndexSettings(recall=1, tile_components=tile_components)
    )
    assert_same_rows(result_df.collect(), expected)


def test_edge_case_rows(spark):
    isolated = [
        None,
        None,
        [],
        [0, -0.0],
        [0, 0],
        [1, None],
        [1, None, 1],
        [1, math.nan],
        [1, math.inf],
        [1, 1, 1],
        [1],
    ]
    connected = [
        (7, [1, 1]),
        (7, [1, 1]),
        (None, [1, 1.01]),
        (3, [1e300, 1e300]),
        (4, [1e-320, 1e-320]),
    ]
    rows = [
        *connected,
        (8, [0.0, 1]),
        (9, [-0.0, 1]),
        (None, [-1, 0]),
        *enumerate(isolated, 20),
    ]
    vectors = embeddings(spark, [(*row, None) for row in rows], "double")
    expected = [(vec_id, 4, 3, vec_id == 3) for vec_id, _ in connected] + [
        (8, 1, 8, True),
        (9, 1, 8, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in rows[7:]]
    assert_same_rows(embedding_components(vectors).collect(), expected)
    deduped_df = drop_similar_vectors(vectors)
    assert deduped_df.dtypes == vectors.dtypes
    assert_same_rows(
        deduped_df.select("vec_id").collect(), [row[:1] for row in expected if row[3]]
    )


@pytest.mark.parametrize("vectors", [[], [None], [[2.0]], [[1.0], [-1.0]]])
def test_tables_without_similar_pairs(spark, vectors):
    df = embeddings(spark, [(n, vector, 0) for n, vector in enumerate(vectors)])
    assert_same_rows(
        embedding_components(df).collect(),
        [(n, 0, n, True) for n in range(len(vectors))],
    )


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, sample_dir, "embeddings").collect())
        ]
    )
    assert_same_rows(
        embedding_groups(spark, sample_dir).collect(), brute_force(vectors)
    )
