"""Test mined triplets against brute-force pairwise scoring, and verify the score bounds used for pruning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from shelfpulse.llm import bit_codes
from shelfpulse.llm.hard_negatives import (
    _FULL_SCORE_RANGE,
    _top_k_per_band,
    _select_candidates,
    mine_hard_negatives,
)
from tests.llm.support import embeddings
from tests.support import assert_same_rows, get_executed_plan


def brute_force(
    rows: list[tuple],
    every: int,
    positives=5,
    negatives=10,
    band_percent=(30, 90),
    scale=256,
) -> list:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    quantized = [[math.floor(scale * x) for x in vector] for _, vector, _ in rows]
    (low, high), triplets = band_percent, []
    for anchor_idx, (anchor, _, label) in enumerate(rows):
        if anchor is None or anchor % every:
            continue
        scores = [
            sum(a * b for a, b in zip(quantized[anchor_idx], other, strict=True))
            for other in quantized
        ]
        ranked = sorted(
            (n for n in range(len(rows)) if n != anchor_idx and abs(scores[n]) < 2**63),
            key=lambda n: -scores[n],
        )
        negative_candidates = [n for n in ranked if rows[n][2] != label]
        for p in [n for n in ranked if rows[n][2] == label][:positives]:
            in_band = [
                n
                for n in negative_candidates
                if low * scores[p] <= 100 * scores[n] <= high * scores[p]
            ]
            for rank, n in enumerate(in_band[:negatives], 1):
                triplets.append(
                    (anchor, rows[p][0], rank, rows[n][0], scores[p], scores[n])
                )
    return triplets


def generate_clustered_rows(count: int, dimension: int) -> list[tuple]:
    rng = np.random.default_rng(dimension)
    centroids = rng.normal(size=(4, dimension))
    labels = rng.integers(4, size=count)
    vectors = (centroids[labels] + rng.normal(size=(count, dimension))) * rng.uniform(
        0.2, 1, (count, 1)
    )
    return list(
        zip(
            range(-50, count - 50),
            vectors.astype(np.float32).tolist(),
            labels.tolist(),
            strict=True,
        )
    )


def run_mining(
    spark, rows: list[tuple], every: int, element_type: str = "float", **options
):
    return mine_hard_negatives(
        embeddings(spark, rows, element_type), F.col("vec_id") % every == 0, **options
    )


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=70),
        elements=st.integers(-(10**6), 10**6),
    )
)
def test_score_interval_contains_exact_score(vectors):
    (direction, *_), (norm, *_) = bit_codes.rotate(vectors.astype(float))
    lower, upper = bit_codes.score_intervals(
        direction, norm, bit_codes.encode(vectors.astype(float))
    )
    assert (lower <= vectors @ vectors[0]).all() and (
        vectors @ vectors[0] <= upper
    ).all()


def test_prunes_most_rows_when_top_k_is_well_separated():
    vectors = np.random.default_rng(1).integers(-100, 100, (5000, 64)).astype(float)
    vectors[1:6] = vectors[0] + vectors[1:6] // 10
    (direction,), (norm,) = bit_codes.rotate(vectors[:1])
    scored = set()

    def score(rows: np.ndarray) -> np.ndarray:
        scored.update(rows)
        return vectors[rows] @ vectors[0]

    intervals = bit_codes.score_intervals(direction, norm, bit_codes.encode(vectors))
    [(top_k, _)] = _top_k_per_band(*intervals, score, np.array([_FULL_SCORE_RANGE]), 6)
    assert sorted(top_k) == [*range(6)] and len(scored) < 500


@pytest.mark.parametrize("rows", [0, 5, 2000])
def test_selects_candidates_nearest_to_each_upper_bound(rows):
    estimates = np.random.default_rng(3).normal(0, 100, rows)
    upper_bounds = np.array([10**6, 150, 150, 20])
    nearest = {
        row
        for bound in upper_bounds
        for row in np.argsort(np.abs(estimates - bound))[:8]
    }
    assert _select_candidates(estimates, upper_bounds, 8).tolist() == sorted(nearest)


@pytest.mark.parametrize(("dimension", "part_components"), [(3, 1 << 20), (130, 2000)])
def test_triplets_match_brute_force_regardless_of_partitioning(
    spark, dimension, part_components
):
    rows = generate_clustered_rows(400, dimension)
    actual = run_mining(spark, rows, 10, part_components=part_components).collect()
    assert len(actual) > 500
    assert_same_rows(actual, brute_force(rows, 10))


def test_ties_band_boundaries_and_many_duplicates(spark, as_on_a_cluster):
    rng = np.random.default_rng(2)
    options = {"positives": 3, "negatives": 40, "band_percent": (50, 100), "scale": 1}
    rows = [
        (n, rng.integers(-2, 3, 2).tolist() if n % 3 else [1, 1], int(rng.integers(3)))
        for n in range(600)
    ]
    result_df = run_mining(spark, rows, 25, **options)
    assert_same_rows(result_df.collect(), brute_force(rows, 25, **options))
    assert "Broadcast" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


@pytest.mark.parametrize("part_components", [1 << 20, 700])
def test_anchors_are_matched_within_same_dimension(spark, part_components):
    dimension_groups = [
        [
            (1000 * dimension + vec_id, *row)
            for vec_id, *row in generate_clustered_rows(count, dimension)
        ]
        for dimension, count in {8: 200, 1: 40, 5: 60, 70: 120}.items()
    ]
    mixed_rows = sorted(
        (row for group in dimension_groups for row in group),
        key=lambda row: row[0] % 1000,
    )
    expected = [brute_force(group, 10) for group in dimension_groups]
    assert all(expected)
    result_df = run_mining(
        spark, [*mixed_rows, (1, [1.0, 1.0], 0)], 10, part_components=part_components
    )
    assert_same_rows(
        result_df.collect(), [triplet for triplets in expected for triplet in triplets]
    )


def test_edge_case_rows(spark):
    valid_rows = generate_clustered_rows(80, 3)
    valid_rows += [
        valid_rows[50],
        valid_rows[51],
        (None, [0.5, 0.5, 0.5], 1),
        (40, [0, 0, 0], 1),
        (50, [1, 1, 1], 9),
    ]
    valid_rows += [(60, [1e9, 0, 0], 1), (61, [1e9, 1, 0], 1), (62, [6e8, 0, 0], 2)]
    vectors = [
        None,
        [],
        [1, 1],
        [1, None, 1],
        [1, math.nan, 1],
        [1, -math.inf, 1],
        [1, 1e300, 1],
    ]
    excluded_rows = [(100 + 10 * n, vector, 1) for n, vector in enumerate(vectors)] + [
        (200, [1, 1, 1], None)
    ]
    assert_same_rows(
        run_mining(spark, valid_rows + excluded_rows, 10, "double").collect(),
        brute_force(valid_rows, 10),
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, None, 1)], [(0, [1.0], 1)], [(1, [1.0], 1), (2, [1.0], 1)]]
)
def test_returns_no_triplets_without_rows_anchors_or_candidates(spark, rows):
    result_df = run_mining(spark, rows, 10)
    assert result_df.collect() == [] and [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]
