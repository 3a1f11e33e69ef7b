"""Tests comparing each exact-result query with its reference SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfpulse.plans.registry import (
    discover_queries,
    build_reference_sql,
    has_reference_sql,
)
from tests.support import assert_matches_sql

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if has_reference_sql(name)]
# The photo audit raises an error when there are no IDs to audit; its own tests cover that case.
CASES = [
    (dataset, name)
    for dataset in ("sample_dir", "awkward_dir", "empty_dir")
    for name in EXACT_QUERIES
    if (dataset, name) != ("empty_dir", "photo_audit")
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, because a single small query leaves most cores idle."""

    def assert_matches_reference(data_dir: str, name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, build_reference_sql(name)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            assert_matches_reference,
            request.getfixturevalue(case["data"]),
            case["name"],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(EXACT_QUERIES)))
def test_model_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
