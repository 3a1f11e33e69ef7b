"""Tests that partition counts scale with input size, bounding rows per task without changing results."""

from __future__ import annotations

import math
import re
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from shelfpulse import Tables
from shelfpulse.jobs.ingest import StockStore
from shelfpulse.operators.snapshot_health import (
    check_snapshot_health,
    aggregate_warehouse_snapshots,
)
from shelfpulse.plans.finance import queries as finance
from shelfpulse.plans.registry import discover_queries, build_reference_sql
from tests.support import (
    assert_matches_sql,
    list_data_files,
    get_executed_plan,
    fetch_sql_rows,
)

SMALL_ROWS_PER_TASK = 20


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("shelfpulse.operators.tasks.ROWS_PER_TASK", SMALL_ROWS_PER_TASK)


def assert_repartitioned_before_grouping(plan: str, row_count: int) -> None:
    """Assert rows are hashed by item into enough partitions before any item-day or listing-day aggregation."""
    repartition_match = re.search(
        r"hashpartitioning\([^)]*item_id[^)]*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert repartition_match and int(repartition_match[1]) >= math.ceil(
        row_count / SMALL_ROWS_PER_TASK
    )
    for keys in re.findall(
        r"Aggregate\(keys?=\[(.*?)\]", plan[repartition_match.end() :]
    ):
        assert not ("_id#" in keys and "dt#" in keys)


def count_valid_stock_rows(data_dir: str) -> int:
    return len(
        fetch_sql_rows(
            data_dir, "FROM stock_daily WHERE dt IS NOT NULL AND rtrim(item_id) <> ''"
        )
    )


def test_single_partition_snapshot_is_sorted_and_written_by_multiple_tasks(
    spark, output
):
    stock = spark.range(0, 1_500_000, 1, 1).selectExpr(
        "string(id) AS item_id",
        "DATE '2026-04-01' AS dt",
        "'alpha' AS marketplace",
        "'East' AS warehouse",
        "'M' AS size",
        "1L AS qty",
    )
    store = StockStore(spark, output)
    store.refresh(stock)
    rows_per_task = Counter()
    for file in list_data_files(f"{output}/stock"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert max(rows_per_task.values()) <= 1_000_000
    assert store.audit().select("held_rows", "state").collect() == [
        (1_500_000, "intact")
    ]


@pytest.mark.parametrize(
    "name", ["stock_snapshot_audit", "funnel_ingest", "cost_history_merge"]
)
def test_repartitioned_loads_preserve_null_and_duplicate_rows(
    spark, awkward_dir, small_tasks, name
):
    assert_matches_sql(
        discover_queries()[name](spark, awkward_dir),
        awkward_dir,
        build_reference_sql(name),
    )


def test_stored_item_counts_use_bounded_partitions(spark, awkward_dir, small_tasks):
    summary = discover_queries()["stock_snapshot_ingest"](spark, awkward_dir)
    assert_repartitioned_before_grouping(
        get_executed_plan(summary), count_valid_stock_rows(awkward_dir)
    )
    assert_matches_sql(
        summary, awkward_dir, build_reference_sql("stock_snapshot_ingest")
    )


def test_item_day_aggregation_and_forward_fill_use_bounded_partitions(
    spark, awkward_dir, small_tasks
):
    with patch.object(
        finance, "export_item_days", side_effect=finance.export_item_days
    ) as export_spy:
        mart = finance.item_daily_mart(spark, awkward_dir)
    window_plan, _, aggregate_plan = get_executed_plan(
        export_spy.call_args.args[0]
    ).partition("HashAggregate")
    for plan in (window_plan, aggregate_plan):
        assert_repartitioned_before_grouping(plan, mart.count())
    assert_matches_sql(mart, awkward_dir, build_reference_sql("item_daily_mart"))


def test_warehouse_item_counts_use_bounded_partitions(spark, awkward_dir, small_tasks):
    stock = Tables(spark, awkward_dir)["stock_daily"]
    assert_repartitioned_before_grouping(
        get_executed_plan(aggregate_warehouse_snapshots(stock)),
        count_valid_stock_rows(awkward_dir),
    )
    assert_matches_sql(
        check_snapshot_health(stock),
        awkward_dir,
        build_reference_sql("stock_snapshot_health"),
    )
