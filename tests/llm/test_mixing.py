"""Test source mixing: hand-computed targets, the sampling rate formula, and rounding to copy counts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfpulse.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, make_df

RNG = random.Random(1)
SIZES = {
    "big": [RNG.randint(1, 60) for _ in range(600)] + [20_000],
    "nearly full": [1, 2, 5, 40, 300, 3000],
    "small": [10, 30],
    "unwanted": [7, 7],
    "wordless": [0],
    None: [RNG.randint(1, 200) for _ in range(80)] + [0],
}
WEIGHTS = [
    ("big", 1.0),
    ("nearly full", 0.5),
    ("small", 5.0),
    ("wordless", 1.0),
    (None, 1.0),
    ("absent", 9.0),
]


def corpus(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id long, source string, text string", rows)
    )


@pytest.fixture(scope="module")
def inputs(spark):
    texts = [
        (source, "w\t" * size or None)
        for source, sizes in SIZES.items()
        for size in sizes
    ]
    docs = corpus(spark, [(n, *row) for n, row in enumerate(texts)])
    return docs, make_df(spark, "source string, weight double", WEIGHTS)


@pytest.fixture(scope="module")
def plan(inputs) -> dict:
    by_source = defaultdict(list)
    for row in plan_mix(*inputs).collect():
        by_source[row.source].append(row)
    return by_source


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = corpus(
        spark, [(1, source, "") for source in ["é", None, "a10", "a2", "Z", "a2"]]
    )
    assert dict(assign_round_robin_weights(docs).collect()) == {
        "Z": 1,
        "a10": 2,
        "a2": 3,
        "é": 1,
        None: 2,
    }


def test_redistributes_excess_budget_from_capped_sources(plan):
    words_per_weight = (sum(map(sum, SIZES.values())) - 3 * 40) / (1 + 0.5 + 1)
    expected = {
        "big": words_per_weight,
        "nearly full": 0.5 * words_per_weight,
        None: words_per_weight,
        "small": 120,
        "unwanted": 0,
        "wordless": 0,
    }
    assert {source: rows[0].target for source, rows in plan.items()} == pytest.approx(
        expected
    )
    assert {
        source: sorted(row.size for row in rows) for source, rows in plan.items()
    } == {source: sorted(sizes) for source, sizes in SIZES.items()}


def test_rates_follow_capped_exponential_and_meet_source_target(plan):
    for rows in plan.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-6
        )
        if tilts := [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 0 < row.rate < 3
        ]:
            expected = [math.exp(min(tilts[0] * row.size, math.log(3))) for row in rows]
            assert [row.rate for row in rows] == pytest.approx(expected)


def test_rates_match_reference_bisection(plan):
    for source in ("big", "nearly full", None):
        sizes = np.array([row.size for row in plan[source]])
        low = -50.0
        high = 50.0
        for _ in range(200):
            tilt = (low + high) / 2
            rates = np.exp(np.minimum(tilt * sizes, math.log(3)))
            low, high = (
                (tilt, high) if rates @ sizes < plan[source][0].target else (low, tilt)
            )
        assert [row.rate for row in plan[source]] == pytest.approx(rates, rel=1e-4)


def test_rounding_error_is_at_most_half_the_largest_document(plan):
    for rows in plan.values():
        assert all(
            row.copies in (math.floor(row.rate), math.ceil(row.rate)) for row in rows
        )
        max_size = max((row.size for row in rows if row.rate % 1), default=0)
        assert (
            abs(sum(row.copies * row.size for row in rows) - rows[0].target)
            <= max_size / 2
        )


def test_rounding_error_is_small_without_outlier_documents(plan):
    assert sum(row.copies * row.size for row in plan[None]) == pytest.approx(
        plan[None][0].target, abs=5
    )


def test_mix_matches_planned_copies_regardless_of_partitioning(
    inputs, plan, as_on_a_cluster
):
    docs, weights = inputs
    mixed_df = mix_sources(docs.repartition(5), weights)
    assert mixed_df.columns == docs.columns
    planned = {
        row.doc_id: row.copies for rows in plan.values() for row in rows if row.copies
    }
    assert Counter(row.doc_id for row in mixed_df.select("doc_id").collect()) == planned


def test_duplicate_rows_and_null_ids_are_separate_documents(spark):
    docs = corpus(
        spark, [(1, "a", "x y")] * 4 + [(None, "b", "x y"), (None, "b", "z z")]
    )
    planned = (
        plan_mix(docs, assign_round_robin_weights(docs))
        .select("doc_id", "copies")
        .collect()
    )
    assert_same_rows(planned, [(1, 0), (1, 0), (1, 1), (1, 1), (None, 2), (None, 2)])


def test_mix_matches_plan_without_shuffling_text(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    weights = assign_round_robin_weights(docs)
    planned = [
        row.doc_id
        for row in plan_mix(docs, weights).collect()
        for _ in range(row.copies)
    ]
    mixed_df = mix_sources(docs, weights)
    assert sorted(row.doc_id for row in mixed_df.collect()) == sorted(planned)
    assert "ShuffleQueryStage" not in get_executed_plan(mixed_df)
