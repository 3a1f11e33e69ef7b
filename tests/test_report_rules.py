"""Tests for the report's business rules against a hand-computed example."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfpulse import Tables
from shelfpulse.operators import metrics
from shelfpulse.operators.audit import build_run_audit
from shelfpulse.operators.outliers import (
    LABELS,
    with_eligibility,
    item_verdicts,
    peer_benchmarks,
)
from shelfpulse.operators.report import select_report_columns, report_totals, top_items
from shelfpulse.sources.frames import MissingColumnsError
from tests.support import assert_same_rows, collect_by_key, make_df, make_source_df
from tests.worked_example import PARAMS

LISTED_AND_ACTIVE = {
    "HEALTHY",
    "BORDERLINE",
    "ONE-SIZE",
    "SCARCE",
    "UNSEEN",
    "SOLD-OUT",
    "UNCLICKED",
}


@pytest.fixture(scope="module")
def tables(spark, example_dir):
    return Tables(spark, example_dir)


@pytest.fixture(scope="module")
def judged(tables):
    return item_verdicts(metrics.catalog_metrics(tables, PARAMS), PARAMS)


def test_base_metrics(judged):
    rows = collect_by_key(judged, "item_id")
    assert {
        item: f"{row.ctr_pct} {row.cr_pct} {row.stock_qty} {row.coverage_pct}"
        for item, row in rows.items()
    } == {
        "ONE-SIZE": "0.58 13.04 15 100.00",
        "SOLD-OUT": "1.00 0.00 0 0.00",
        "HEALTHY": "5.00 10.00 30 75.00",
        "UNCLICKED": "0.00 0.00 12 100.00",
        "BORDERLINE": "1.00 8.33 10 20.00",
        "UNSEEN": "0.00 0.00 35 200.00",
        "SCARCE": "1.00 1500.00 9 100.00",
    }
    assert (rows["HEALTHY"].group_owner, rows["SCARCE"].group_owner) == (
        "Owner B",
        None,
    )


def test_verdicts_and_bands(judged):
    assert {
        item: tuple(row[label] for label in LABELS)
        for item, row in collect_by_key(judged, "item_id").items()
    } == {
        "ONE-SIZE": (1, "review", "low", "high", "normal", "high", "high"),
        "SOLD-OUT": (0, "low_stock", "mid", "low", "review", "low", "low"),
        "HEALTHY": (1, "normal", "high", "mid", "normal", "high", "high"),
        "UNCLICKED": (1, "review", "low", "low", None, "high", None),
        "BORDERLINE": (1, "normal", "mid", "mid", "review", "low", "mid"),
        "UNSEEN": (0, "low_impressions", "low", "low", None, None, None),
        "SCARCE": (0, "low_stock", "mid", "high", "normal", "high", "high"),
    }


def test_benchmarks_aggregate_only_eligible_items(judged):
    rows = collect_by_key(peer_benchmarks(judged), "peer_group")
    assert {
        group: (row.ctr_benchmark, row.cr_benchmark) for group, row in rows.items()
    } == {
        "": (135 / 9000, 14 / 135),
        "001 shirts": (112 / 3200, 11 / 112),
        "002 shirts": (23 / 4000, 3 / 23),
        "003 shirts": (None, None),
        "004 shirts": (0, None),
    }


def test_totals_cover_all_items(judged):
    assert tuple(collect_by_key(report_totals(judged), "scope")["all"]) == (
        "all",
        7,
        4,
        13299,
        166,
        29,
        166 / 13299,
        29 / 166,
    )


def test_sold_out_sizes_can_be_excluded_from_coverage(spark, tables):
    params = replace(PARAMS, sizes_need_units=True)
    assert (
        collect_by_key(metrics.catalog_metrics(tables, params), "item_id")[
            "HEALTHY"
        ].coverage_pct
        == 50
    )
    assert ("other", "sizes_need_units", "True") in build_run_audit(
        spark, params, datetime(2026, 4, 13)
    ).collect()


def test_eligibility_uses_rounded_coverage(spark):
    ddl = "product_group string, impressions long, clicks long, orders long, stock_qty long, coverage_pct decimal(9,2)"
    items_df = make_df(
        spark,
        ddl,
        [("g", 1200, 0, 0, 10, Decimal(coverage)) for coverage in ("19.99", "20.00")],
    )
    assert [row.held_back for row in with_eligibility(items_df, PARAMS).collect()] == [
        "low_stock",
        None,
    ]


@pytest.mark.parametrize(
    ("mode", "items", "one_size_coverage", "owner"),
    [
        (
            metrics.ANY_ACTIVITY,
            LISTED_AND_ACTIVE | {"DEAD", "UNLISTED"},
            100,
            "Owner B",
        ),
        (metrics.IN_STOCK_OR_SEEN, LISTED_AND_ACTIVE | {"UNLISTED"}, 100, "Buyer 001"),
        (
            metrics.STOCK_ONLY,
            (LISTED_AND_ACTIVE | {"UNLISTED"}) - {"SOLD-OUT"},
            0,
            "Buyer 001",
        ),
    ],
)
def test_activity_modes(tables, mode, items, one_size_coverage, owner):
    rows = collect_by_key(metrics.activity_metrics(tables, PARAMS, mode), "item_id")
    assert set(rows) == items
    assert (rows["HEALTHY"].coverage_pct, rows["HEALTHY"].group_owner) == (50, owner)
    assert (
        rows["ONE-SIZE"].coverage_pct
        == rows["SCARCE"].coverage_pct
        == one_size_coverage
    )
    assert (rows["UNLISTED"].listing_id, rows["UNLISTED"].impressions) == (None, 0)


@pytest.mark.parametrize(
    ("filters", "count"),
    [
        ({"buyer": ["Buyer 002", "Buyer 003"]}, 3),
        ({"group_owner": ["Owner B"]}, 5),
        ({"group_owner": ["Owner B"], "buyer": ["Buyer 002"]}, 0),
        ({"product_group": ["004 Shirts", "002 shirts"]}, 1),
        ({"brand": [], "colour": ["red"]}, 9),
        ({"brand": ["it's"]}, 0),
    ],
)
def test_filters(tables, filters, count):
    assert (
        metrics.catalog_items(
            tables, replace(PARAMS, filters=filters), metrics.NO_OWNER
        ).count()
        == count
    )


def test_single_catalog_row_must_match_all_filters(spark, example_dir):
    item = {"item_id": "HEALTHY", "entity": "main", "item_class": "goods"}
    rows = [
        {**item, "brand": "Acme", "season": "Summer"},
        {**item, "brand": "Zeta", "season": "Winter"},
    ]
    tables = Tables(
        spark, example_dir, assortment=make_source_df(spark, "assortment", rows)
    )

    def collect_seasons(**filters):
        return [
            row.season
            for row in metrics.catalog_items(
                tables, replace(PARAMS, filters=filters)
            ).collect()
        ]

    assert collect_seasons(brand=["Acme"]) == ["Summer"]
    assert collect_seasons(brand=["Acme"], season=["Winter"]) == []


def test_overlapping_periods_in_single_pass_match_separate_runs(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    params = replace(PARAMS, period_days=14, offset_days=3)
    run_dates = [date(2026, 4, 8), date(2026, 4, 15)]
    expected = [
        (params.period_of(run_date).report_date, *row)
        for run_date in run_dates
        for row in metrics.catalog_metrics(
            tables, replace(params, run_date=run_date), metrics.NO_OWNER
        ).collect()
    ]
    assert_same_rows(
        metrics.weekly_metrics(tables, params, run_dates).collect(), expected
    )


def test_top_items_break_ties_by_id(spark):
    items_df = make_df(
        spark,
        "item_id string, impressions long",
        [("b", 5), ("a", 5), ("c", 9), ("B", 5)],
    )
    assert [tuple(row) for row in top_items(items_df, 3).collect()] == [
        (1, "c", 9),
        (2, "B", 5),
        (3, "a", 5),
    ]


def test_report_raises_on_missing_columns(judged):
    with pytest.raises(MissingColumnsError, match="extra_photos, card_created"):
        select_report_columns(judged.withColumn("manager", F.lit("")))


def test_audit_preserves_filter_value_order(spark):
    params = replace(
        PARAMS,
        filters={"brand": [str(n) for n in range(32, 0, -1)], "buyer": ["Someone"]},
    )
    audit = {
        key: row.value
        for key, row in collect_by_key(
            build_run_audit(spark, params, datetime(2026, 4, 13, 9)), "key"
        ).items()
    }
    assert audit["brand"].split("\n") == [*map(str, range(32, 2, -1)), "2 more"]
    assert (audit["buyer"], audit["season"], audit["generated_at"]) == (
        "Someone",
        "all",
        "2026-04-13 09:00:00",
    )
