"""Tests for the CLI, run in-process with the shared test SparkSession."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from shelfpulse.cli import main
from shelfpulse.jobs.backfill import read_history
from shelfpulse.jobs.ingest import FunnelStore, StockStore
from tests.support import (
    assert_same_rows,
    list_data_files,
    read_rows_from_files,
    corrupt_file,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(example_dir, output):
    return lambda *args: main(
        [*map(str, args), "--data", example_dir, "--output", output]
    )


def test_report_options_override_settings_file(run, output, tmp_path):
    settings_file = tmp_path / "settings.json"
    log_file = tmp_path / "run.log"
    settings_file.write_text(
        json.dumps(
            {
                "min_stock": 3,
                "offset_days": 5,
                "filters": {"buyer": ["Buyer 001", "Buyer 002"]},
            }
        )
    )
    options = [
        "--offset-days",
        3,
        "--filter",
        "product_group=002 Shirts",
        "--filter",
        "product_group=003 Shirts",
    ]
    assert (
        run(
            "report",
            "--run-date",
            "2026-04-15",
            "--settings",
            settings_file,
            "--log-file",
            log_file,
            *options,
        )
        == 0
    )

    assert [
        row["item_id"]
        for row in read_rows_from_files(f"{output}/detail/report_date=2026-04-13")
    ] == ["ONE-SIZE", "SCARCE"]
    audit = {
        row["key"]: row["value"] for row in read_rows_from_files(f"{output}/audit")
    }
    assert (audit["min_stock"], audit["offset_days"], audit["period_days"]) == (
        "3",
        "3",
        "7",
    )
    assert "2 rows" in log_file.read_text()


@pytest.mark.parametrize(
    ("arguments", "stage"),
    [
        (["report", "--period-days", 0], "settings"),
        (["report", "--offset-days", -1], "settings"),
        (["report", "--strict-pages"], "cards"),
        (["photo-audit", "absent.txt"], "photo-audit"),
        (["ingest", "unit_costs", "--repair"], "ingest"),
        (["ingest", "stock_daily", "--min-share", 2], "ingest"),
    ],
)
def test_failure_logs_stage_and_exits_non_zero(run, caplog, arguments, stage):
    assert run(*arguments) == 1
    assert f"stage '{stage}' failed" in caplog.text


def test_backfill(spark, run, output):
    assert run("backfill", "--first-run", "2026-04-06", "--last-run", "2026-04-13") == 0
    assert read_history(spark, output).count() == 8


def test_photo_audit_as_csv(run, output, tmp_path):
    (tmp_path / "ids.txt").write_text("101, 5")
    assert run("photo-audit", tmp_path / "ids.txt", "--format", "csv") == 0
    [csv_file] = Path(output, "photos_found").glob("*.csv")
    assert csv_file.read_text() == "listing_id,request_no,photo_count\n101,1,3\n"


def test_report_reads_data_ingested_from_configured_source(run, output, tmp_path):
    export_file = tmp_path / "stock.csv"
    sources_file = tmp_path / "sources.json"
    export_file.write_text(
        "qty;size;warehouse;marketplace;dt;item_id\n4;m;East;alpha;2026-04-12;healthy\n"
    )
    sources_file.write_text(
        json.dumps(
            {
                "stock_daily": {
                    "path": str(export_file),
                    "format": "csv",
                    "options": {"sep": ";"},
                }
            }
        )
    )
    assert run("ingest", "stock_daily", "--sources", sources_file) == 0
    [row] = read_rows_from_files(
        f"{output}/stock/status=stored/marketplace=alpha/dt=2026-04-12"
    )
    assert (row["item_id"], row["size"], row["qty"]) == ("HEALTHY", "M", 4)

    sources_file.write_text(json.dumps({"stock_daily": {"ingested": output}}))
    assert (
        run(
            "query",
            "outlier_report",
            "--run-date",
            "2026-04-13",
            "--sources",
            sources_file,
        )
        == 0
    )
    assert (
        sum(row["stock_qty"] for row in read_rows_from_files(f"{output}/detail")) == 4
    )


def test_ingest_corrected_funnel_export(spark, run, output, tmp_path):
    export_file = tmp_path / "funnel.json"
    sources_file = tmp_path / "sources.json"
    sources_file.write_text(
        json.dumps({"funnel_daily": {"path": str(export_file), "format": "json"}})
    )
    base_row = dict.fromkeys(
        ["listing_id", "impressions", "carts", "orders", "buyouts", "order_amount"], 1
    )
    for clicks, options in ((500, []), (5, ["--correct"])):
        export_file.write_text(
            json.dumps(
                {
                    **base_row,
                    "clicks": clicks,
                    "dt": "2026-04-12",
                    "loaded_at": "2026-04-13",
                }
            )
        )
        assert run("ingest", "funnel_daily", "--sources", sources_file, *options) == 0
    assert [row.clicks for row in FunnelStore(spark, output).stored().collect()] == [5]


@pytest.mark.parametrize(
    ("store", "name"), [(FunnelStore, "funnel"), (StockStore, "stock")]
)
def test_repair_restores_store_with_corrupt_file(spark, run, output, store, name):
    assert run("ingest", f"{name}_daily") == 0
    original_rows = store(spark, output).stored().collect()
    corrupt_file(min(list_data_files(f"{output}/{name}/status=stored")))
    assert run("ingest", f"{name}_daily", "--repair") == 0
    assert_same_rows(store(spark, output).stored().collect(), original_rows)


def test_verdict_stream_writes_separate_output_per_period(run, output):
    for run_date in ("2026-04-06", "2026-04-13"):
        assert run("stream", "item-verdicts", "--run-date", run_date) == 0
    assert (
        len(read_rows_from_files(f"{output}/alpha_2026-03-30_2026-04-05/verdicts")) == 1
    )
    assert (
        len(read_rows_from_files(f"{output}/alpha_2026-04-06_2026-04-12/verdicts")) == 7
    )


def test_query_uses_run_date_option(run, output):
    assert run("query", "funnel_totals", "--run-date", "2026-04-06") == 0
    assert [
        row["impressions"]
        for row in read_rows_from_files(f"{output}/results/funnel_totals")
    ] == [9999]


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "Daily merchandise value" in capsys.readouterr().out
