"""Tests comparing operators with pure-Python references on skewed data, where one key has a third of the rows."""

from __future__ import annotations

import random
from itertools import accumulate, groupby, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shelfpulse.operators import components, joins
from shelfpulse.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
)
from shelfpulse.operators.ordering import number_rows, number_runs, running_sums
from shelfpulse.workspace import Scratch
from tests.support import assert_same_rows, get_executed_plan, make_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

DDL = "team string, place int, value long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    teams = ["hot", "hot", "hot", "steady", "steady", None, ""]
    sampled_teams = [
        rng.choice([*teams, str(rng.randrange(40)), str(rng.randrange(40))])
        for _ in range(900)
    ]
    return [
        (
            team,
            position,
            1 if team == "steady" else rng.choice([1, 1, 1, -2, None, None]),
        )
        for position, team in enumerate(sampled_teams)
    ]


def group_by_team(rows):
    return [
        [row for row in rows if row[0] == team] for team in {row[0] for row in rows}
    ]


def test_row_numbers_continue_across_partitions(spark, rows):
    numbered_df = number_rows(
        make_df(spark, DDL, rows),
        ["team"],
        [F.desc("place")],
        "number",
        count_as="size",
    )
    expected = [
        (*row, n, len(group))
        for group in group_by_team(rows)
        for n, row in enumerate(reversed(group), start=1)
    ]
    assert_same_rows(numbered_df.collect(), expected)


def test_global_row_numbering_avoids_single_partition(spark, rows):
    numbered_rows = (
        number_rows(make_df(spark, DDL, rows), [], ["place"], "number")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.place + 1, row.number) for row in numbered_rows) == [
        (n, n) for n in range(1, len(rows) + 1)
    ]
    assert len({row.task for row in numbered_rows}) > 3


def test_running_sums_continue_across_partitions(spark, rows):
    sums_df = running_sums(make_df(spark, DDL, rows), ["team"], ["place"], ["value"])
    expected = [
        (*row[:2], running_total)
        for group in group_by_team(rows)
        for row, running_total in zip(
            group, accumulate(row[2] or 0 for row in group), strict=True
        )
    ]
    assert_same_rows(sums_df.collect(), expected)


def test_runs_continue_across_partitions(spark, rows):
    numbered_df = number_runs(
        make_df(spark, DDL, rows), ["team"], ["place"], "value", "run"
    )
    expected = [
        (*row, n)
        for group in group_by_team(rows)
        for n, (_, run) in enumerate(groupby(group, key=lambda row: row[2]), start=1)
        for row in run
    ]
    assert_same_rows(numbered_df.collect(), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_splits_skewed_partition_even_against_aggregate(
    spark, configure, how
):
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            **{f"spark.sql.adaptive.{name}": "8k" for name in size_configs},
        }
    )
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    counts_df = spark.range(60_000).groupBy((F.col("id") % 60_000).alias("key")).count()
    joined_df = lookup_join(facts_df, counts_df, "key", how).agg(
        F.count("*"), F.max(F.struct("*"))
    )
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.first()[0] == 60_000


def test_lookup_join_is_null_safe_only_when_requested(spark):
    left_df = make_df(spark, "key string", [(None,), ("",)])
    right_df = make_df(spark, "key string, value int", [(None, 1), ("", 2)])
    assert dict(lookup_join(left_df, right_df, "key").collect()) == {None: None, "": 2}
    assert dict(lookup_join(left_df, right_df, "key", match_nulls=True).collect()) == {
        None: 1,
        "": 2,
    }


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_size_limit(spark, monkeypatch, max_bytes, join):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    assert join in get_executed_plan(
        spark.range(1000).join(broadcast_if_small(spark.range(100)), "id")
    )


@pytest.mark.parametrize(("max_bytes", "kept"), [(10_000, 100), (100, 1000)])
def test_facts_are_prefiltered_only_when_keys_fit_broadcast_limit(
    spark, monkeypatch, max_bytes, kept
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    assert prefilter_by_keys(spark.range(1000), spark.range(100), "id").count() == kept


def reference_connected_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]


def test_connected_components_converge_quickly_on_long_chains_hubs_and_cycles(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(500)),
        *pairwise(rng.sample(range(1000, 1500), 500)),
        *((2999, node) for node in range(2000, 2600)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(160)),
        (7000, 7000),
    ]
    with patch.object(
        Scratch, "store", autospec=True, side_effect=Scratch.store
    ) as store_spy:
        components_df = components.connected_components(
            make_df(spark, "a int, b int", edges), "a", "b"
        )
    assert_same_rows(components_df.collect(), reference_connected_components(edges))
    assert store_spy.call_count <= 12


def test_plan_size_estimate_stays_bounded_over_many_iterations(spark):
    edges_df = spark.range(19_999).selectExpr("id AS a", "id + 1 AS b")
    components_df = components.connected_components(edges_df, "a", "b")
    assert components_df.groupBy("root").count().collect() == [(0, 19_999)]
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**7
    )
