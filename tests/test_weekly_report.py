"""Tests for the weekly report job: outputs, overwrite behavior and failure handling."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from shelfpulse import FileSource, Tables
from shelfpulse.jobs.card_store import read_card_snapshot
from shelfpulse.jobs.stages import StageError
from shelfpulse.jobs.weekly_report import read_report, run_weekly_report
from shelfpulse.plans.registry import build_reference_sql
from shelfpulse.sources.sinks import ReportFolder
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    list_data_files,
    read_rows_from_files,
    make_source_df,
)
from tests.worked_example import PARAMS, make_dropped_file

ITEMS_BY_IMPRESSIONS_DESC = [
    "ONE-SIZE",
    "SOLD-OUT",
    "HEALTHY",
    "UNCLICKED",
    "BORDERLINE",
    "UNSEEN",
    "SCARCE",
]


@pytest.fixture
def absent(tmp_path):
    """Return a source with a nonexistent path, so any attempt to read it fails."""
    return FileSource(str(tmp_path / "absent.parquet"))


def make_card_cache_df(spark, text):
    return make_source_df(
        spark, "dropped_files", [make_dropped_file(1, "card_cache", text)]
    )


def collect_card_columns(report):
    return {
        item: (row.extra_photos, row.card_created)
        for item, row in collect_by_key(report, "item_id").items()
    }


def test_report_is_enriched_ordered_and_written(
    spark, example_dir, output, caplog, as_on_a_cluster
):
    caplog.set_level(logging.INFO, "shelfpulse")
    rows = collect_by_key(
        run_weekly_report(Tables(spark, example_dir), PARAMS, output), "item_id"
    )

    assert list(rows) == ITEMS_BY_IMPRESSIONS_DESC
    enriched = {
        item: (row.manager, row.extra_photos, row.card_created)
        for item, row in rows.items()
    }
    assert enriched["HEALTHY"] == ("New Manager", 3, "15.01.2024")
    assert enriched["SCARCE"] == ("Unassigned", 0, "")
    assert "7 rows, 3 with a known manager, 2 with a card date" in caplog.text

    output_tables = {
        name: read_rows_from_files(f"{output}/{name}/report_date=2026-04-13")
        for name in ("detail", "totals", "benchmarks", "audit")
    }
    assert {name: len(table) for name, table in output_tables.items()} == {
        "detail": 7,
        "totals": 5,
        "benchmarks": 5,
        "audit": 14,
    }
    assert [
        row["item_id"] for row in output_tables["detail"]
    ] == ITEMS_BY_IMPRESSIONS_DESC
    assert read_card_snapshot(spark, output).count() == 7
    assert [
        row["page_no"] for row in read_rows_from_files(f"{output}/card_quarantine")
    ] == [3]


def test_csv_preserves_blanks_nulls_quotes_and_line_breaks(spark, awkward_dir, output):
    run_weekly_report(Tables(spark, awkward_dir), PARAMS, output, file_format="csv")
    report = read_report(spark, ReportFolder(output, PARAMS.run_date, "csv"))
    assert_matches_sql(report, awkward_dir, build_reference_sql("outlier_report"))
    assert list(Path(output, "totals").rglob("*.csv"))


def test_rerun_overwrites_only_its_date_partition_even_with_empty_result(
    spark, example_dir, output
):
    tables = Tables(spark, example_dir)
    run_weekly_report(tables, replace(PARAMS, run_date=date(2026, 4, 6)), output)
    run_weekly_report(tables, PARAMS, output)
    previous_week_files = list_data_files(f"{output}/detail/report_date=2026-04-06")

    assert (
        run_weekly_report(
            tables, replace(PARAMS, filters={"brand": ["none"]}), output
        ).collect()
        == []
    )
    assert (
        list_data_files(f"{output}/detail/report_date=2026-04-06")
        == previous_week_files
    )
    remaining = (
        spark.read.parquet(f"{output}/detail")
        .select("report_date", "item_id")
        .collect()
    )
    assert remaining == [(date(2026, 4, 6), "HEALTHY")]


def test_valid_cache_is_used_without_reading_card_pages(
    spark, example_dir, output, absent
):
    cache = make_card_cache_df(
        spark, "listing;photos;created\n102;9;2020-02-02T00:00:00\n0101;8"
    )
    tables = Tables(spark, example_dir, dropped_files=cache, card_pages=absent)
    cards = collect_card_columns(
        run_weekly_report(tables, PARAMS, output, use_cache=True)
    )
    assert (cards["BORDERLINE"], cards["HEALTHY"]) == ((7, "02.02.2020"), (0, ""))
    assert not Path(output, "card_snapshot").exists()


def test_corrupt_cache_is_rebuilt(spark, example_dir, output, caplog):
    # The second photo count is intentionally non-numeric.
    tables = Tables(
        spark,
        example_dir,
        dropped_files=make_card_cache_df(spark, "listing;photos\n101;9\n102;many"),
    )
    assert collect_card_columns(
        run_weekly_report(tables, PARAMS, output, use_cache=True)
    )["HEALTHY"] == (3, "15.01.2024")
    assert "cache is damaged" in caplog.text
    assert read_card_snapshot(spark, output).count() == 7


def test_missing_cache_is_rebuilt_even_if_previous_snapshot_exists(
    spark, example_dir, output, caplog
):
    tables = Tables(spark, example_dir)
    full_report = run_weekly_report(tables, PARAMS, output).collect()
    run_weekly_report(
        tables, replace(PARAMS, filters={"product_group": ["002 Shirts"]}), output
    )
    assert read_card_snapshot(spark, output).count() == 2
    assert (
        run_weekly_report(tables, PARAMS, output, use_cache=True).collect()
        == full_report
    )
    assert "cache is missing" in caplog.text
    assert read_card_snapshot(spark, output).count() == 7


def test_unreadable_cache_is_rebuilt(spark, example_dir, output, absent, caplog):
    report = run_weekly_report(
        Tables(spark, example_dir, dropped_files=absent), PARAMS, output, use_cache=True
    )
    assert collect_card_columns(report)["HEALTHY"] == (3, "15.01.2024")
    assert "stage 'card cache' failed" in caplog.text


def test_report_tolerates_manager_audit_and_snapshot_stage_failures(
    spark, example_dir, output, absent, caplog
):
    Path(output).mkdir()
    for blocked_dir in ("audit", "card_snapshot"):
        Path(output, blocked_dir).write_text("a file where a folder is needed")
    report = run_weekly_report(
        Tables(spark, example_dir, dropped_files=absent), PARAMS, output
    )
    assert {row.manager for row in report.collect()} == {"Unassigned"}
    assert collect_card_columns(report)["HEALTHY"] == (3, "15.01.2024")
    assert all(
        f"Going on although stage '{name}' failed" in caplog.text
        for name in ("managers", "audit", "snapshot")
    )


def test_failures_identify_stage_and_preserve_previous_report(
    spark, example_dir, output
):
    tables = Tables(spark, example_dir)
    run_weekly_report(tables, PARAMS, output)
    files_before = list_data_files(f"{output}/detail"), list_data_files(
        f"{output}/card_snapshot"
    )

    with pytest.raises(
        StageError, match="'metrics' failed: stock_daily lacks required columns: qty"
    ):
        run_weekly_report(
            Tables(spark, example_dir, stock_daily=tables["stock_daily"].drop("qty")),
            PARAMS,
            output,
        )
    with pytest.raises(StageError, match="'cards' failed: 1 card pages"):
        run_weekly_report(tables, PARAMS, output, strict_pages=True)
    assert (
        list_data_files(f"{output}/detail"),
        list_data_files(f"{output}/card_snapshot"),
    ) == files_before
