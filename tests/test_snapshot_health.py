"""Tests for detecting stock snapshots that are partial, duplicated or missing a warehouse."""

from __future__ import annotations

from datetime import date

import pytest

from shelfpulse.operators.snapshot_health import check_snapshot_health
from shelfpulse.plans.registry import build_reference_sql
from shelfpulse.plans.stock.queries import stock_snapshot_health
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    make_source_df,
    write_tables,
)


def snapshot(
    day: int, warehouse: str | None, item_count: int, copies: int = 1
) -> list[dict]:
    base_row = {
        "marketplace": "alpha",
        "warehouse": warehouse,
        "dt": date(2026, 4, day),
        "qty": 1,
    }
    return [
        {**base_row, "item_id": f"item {number}"} for number in range(item_count)
    ] * copies


def test_anomalies_are_detected_against_history_without_affecting_later_snapshots(
    spark, tmp_path
):
    east_sizes = {1: (10,), 2: (10,), 3: (4,), 4: (10, 2), 5: (5,), 7: (20,), 8: (10,)}
    rows = [
        row for day, size in east_sizes.items() for row in snapshot(day, "East", *size)
    ]
    rows += snapshot(1, None, 3) + snapshot(4, None, 3)
    rows += [
        {**rows[0], **overrides}
        for overrides in (
            {"item_id": None},
            {"item_id": " "},
            {"dt": None},
            {"item_id": "ITEM 0 "},
        )
    ]
    data_dir = write_tables(tmp_path, {"stock_daily": rows})
    health_df = stock_snapshot_health(spark, data_dir)
    assert_matches_sql(
        health_df, data_dir, build_reference_sql("stock_snapshot_health")
    )

    actual = collect_by_key(
        health_df.selectExpr("*", "day(dt) AS day"), "warehouse", "day"
    )
    assert [actual["East", day].status for day in east_sizes] == [
        "first",
        "whole",
        "partial",
        "doubled",
        *["whole"] * 3,
    ]
    assert (actual["East", 1].row_count, actual["East", 1].item_count) == (11, 10)
    assert {
        key: row.missed_after for key, row in actual.items() if row.missed_after
    } == {(None, 1): 2, (None, 4): 3}


@pytest.mark.parametrize(
    "setting", [{"history": 0}, {"partial_pct": 101}, {"doubled_pct": 100}]
)
def test_settings_that_would_flag_healthy_snapshots_are_rejected(spark, setting):
    with pytest.raises(ValueError):
        check_snapshot_health(make_source_df(spark, "stock_daily", []), **setting)
