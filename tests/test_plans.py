"""Tests for physical plans: predicate pushdown, column and partition pruning, and disallowed operators."""

from __future__ import annotations

import re

import pytest

from shelfpulse import Tables
from shelfpulse.jobs.ingest import StockStore
from shelfpulse.operators import joins
from shelfpulse.operators.cards import latest_cards, scan_cards
from shelfpulse.operators.metrics import ANY_ACTIVITY, activity_metrics, catalog_metrics
from shelfpulse.plans.common import PARAMS
from shelfpulse.plans.registry import discover_queries
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def full_plans(configure, as_on_a_cluster):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def find_table_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def test_base_query_scans_each_fact_table_once_with_pushdown_and_column_pruning(
    spark, sample_dir
):
    plan = get_executed_plan(catalog_metrics(Tables(spark, sample_dir), PARAMS))
    [stock_scan], [funnel_scan] = find_table_scans(
        plan, "stock_daily"
    ), find_table_scans(plan, "funnel_daily")
    assert (
        "EqualTo(dt,2026-04-12)" in stock_scan
        and "EqualTo(marketplace,alpha)" in stock_scan
        and "warehouse" not in stock_scan
    )
    assert (
        "GreaterThanOrEqual(dt,2026-04-06)" in funnel_scan
        and "LessThanOrEqual(dt,2026-04-12)" in funnel_scan
    )
    assert (
        "struct<listing_id:bigint,dt:date,impressions:bigint,clicks:bigint,orders:bigint>"
        in funnel_scan
    )
    assert "prices" not in find_table_scans(plan, "listings")[0]
    assert "Broadcast" not in plan


def test_activity_query_scans_each_fact_table_once(spark, sample_dir):
    plan = get_executed_plan(
        activity_metrics(Tables(spark, sample_dir), PARAMS, ANY_ACTIVITY)
    )
    assert [
        len(find_table_scans(plan, table))
        for table in ("stock_daily", "funnel_daily", "listings")
    ] == [1, 1, 1]


def test_ingested_stock_scan_is_partition_pruned_to_one_snapshot(
    spark, example_dir, output
):
    store = StockStore(spark, output)
    store.ingest(Tables(spark, example_dir)["stock_daily"])
    tables = Tables(spark, example_dir, stock_daily=store.stored())
    [scan] = find_table_scans(
        get_executed_plan(catalog_metrics(tables, PARAMS)), f"{output}/stock]"
    )
    assert re.search(
        r"PartitionFilters: \[.*= alpha.*= 2026-04-12.*\], PushedFilters", scan
    )


def test_card_pages_are_reparsed_only_on_parse_failure(spark, sample_dir):
    plan = get_executed_plan(
        latest_cards(scan_cards(Tables(spark, sample_dir)["card_pages"]))
    )
    assert (
        plan.count("parseJson") == 2
        and plan.count("regexp_replace(regexp_replace(") == 1
    )
    assert re.search(r"coalesce\(static_invoke\(\w+\.parseJson", plan)


@pytest.mark.parametrize(
    "name",
    [
        "item_verdicts",
        "enrichment_coverage",
        "settlement_weekly_profit",
        "stockout_spells",
        "missing_sizes",
        "cost_imputation",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_unchecked_broadcast(
    spark, example_dir, name, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    plan = (
        discover_queries()[name](spark, example_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("EvalPython|InPandas|Cartesian|NestedLoop|Broadcast", plan)
