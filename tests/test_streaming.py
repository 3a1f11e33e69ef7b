"""Tests for streaming jobs: incremental file ingestion, mid-batch failures and checkpoint recovery."""

from __future__ import annotations

import os
import random
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from shelfpulse import FileSource, Tables
from shelfpulse.plans.registry import build_reference_sql
from shelfpulse.plans.report.queries import item_verdicts
from shelfpulse.sources.stores import VersionedTable
from shelfpulse.streaming.cards import CardStream
from shelfpulse.streaming.funnel import ItemVerdictStream, WeeklyFunnelStream
from shelfpulse.streaming.settlements import (
    AcquiringReleaseStream,
    SettlementMatchingStream,
)
from shelfpulse.streaming.stock import LatestStockStream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    stopped_at,
)
from tests.worked_example import PARAMS, build_example_tables, make_page

START = datetime(2026, 2, 1)


class LandingZone:
    """Source directories that receive files atomically, with increasing modification times."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.clock = count(1_700_000_000)

    def tables(self, *streaming_tables: str, others: str | None = None) -> Tables:
        for name in streaming_tables:
            (self.root / name).mkdir(exist_ok=True)
        return Tables(
            self.spark,
            others,
            **{name: FileSource(str(self.root / name)) for name in streaming_tables},
        )

    def land(self, table_name: str, *rows: dict) -> None:
        mtime = next(self.clock)
        staging_file = self.root / f"{mtime}.parquet"
        pq.write_table(make_arrow_table(table_name, rows), staging_file)
        os.utime(staging_file, (mtime, mtime))
        staging_file.rename(self.root / table_name / staging_file.name)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def make_operation(
    operation_id: int, operation_type: str, posting_id: str | None, day_offset: int
) -> dict:
    return {
        "operation_id": operation_id,
        "operation_type": operation_type,
        "posting_id": posting_id,
        "loaded_at": START + timedelta(day_offset),
    }


def make_order_line(posting_id: str, day_offset: int) -> dict:
    return {
        "posting_id": posting_id,
        "qty": 2,
        "cost": Decimal(5),
        "vat": "10",
        "loaded_at": START + timedelta(day_offset),
    }


@pytest.mark.parametrize(
    ("query", "job", "sources", "writes_per_batch"),
    [
        ("stream_weekly_funnel", WeeklyFunnelStream, ["funnel_daily"], 1),
        (
            "stream_item_verdicts",
            partial(ItemVerdictStream, params=PARAMS),
            ["funnel_daily", "stock_daily"],
            2,
        ),
        ("stream_card_upsert", CardStream, ["card_pages"], 2),
        ("stream_latest_stock", LatestStockStream, ["stock_daily"], 1),
        ("stream_acquiring_release", AcquiringReleaseStream, ["settlements"], 2),
        (
            "stream_settlement_matching",
            SettlementMatchingStream,
            ["settlements", "postings"],
            4,
        ),
    ],
)
def test_results_are_unaffected_by_batching_and_restart(
    inbox, awkward_dir, output, query, job, sources, writes_per_batch
):
    tables = inbox.tables(*sources, others=awkward_dir)
    for name, num_files in zip(sources, (3, 4), strict=False):
        rows = generate_edge_case_tables()[name]
        random.Random(0).shuffle(rows)
        if job is SettlementMatchingStream:
            rows.sort(key=lambda row: row["loaded_at"])
        for part in range(num_files):
            inbox.land(
                name,
                *rows[
                    len(rows) * part // num_files : len(rows) * (part + 1) // num_files
                ],
            )

    with stopped_at(VersionedTable, "_write", call=writes_per_batch + 1, after=True):
        job(tables, output, files_per_batch=1).catch_up()
    assert_matches_sql(
        job(tables, output, files_per_batch=1).catch_up(),
        awkward_dir,
        build_reference_sql(query),
    )


def test_late_row_rewrites_only_its_own_week(inbox, output):
    job = WeeklyFunnelStream(inbox.tables("funnel_daily"), output)
    on_time_row = {
        "listing_id": 1,
        "dt": date(2026, 2, 8),
        "impressions": 10,
        "loaded_at": datetime(2026, 2, 9, 23),
    }
    inbox.land("funnel_daily", on_time_row, {**on_time_row, "listing_id": 2})
    job.catch_up()
    inbox.land(
        "funnel_daily", {**on_time_row, "clicks": 5, "loaded_at": datetime(2027, 1, 1)}
    )
    weeks = collect_by_key(job.catch_up(), "listing_id")
    assert [
        (weeks[n].impressions, weeks[n].ctr, weeks[n].late_rows) for n in (1, 2)
    ] == [(20, 0.25, 1), (10, 0, 0)]
    assert inbox.spark.read.parquet(f"{output}/weeks/v00000001-*").count() == 1


def test_verdict_is_updated_when_traffic_for_other_items_arrives(
    inbox, example_dir, output
):
    job = ItemVerdictStream(
        inbox.tables("funnel_daily", others=example_dir), output, PARAMS
    )
    funnel = build_example_tables()["funnel_daily"]
    inbox.land("funnel_daily", *(row for row in funnel if row["listing_id"] == 103))
    assert collect_by_key(job.catch_up(), "item_id")["ONE-SIZE"].verdict == "normal"
    inbox.land("funnel_daily", *(row for row in funnel if row["listing_id"] != 103))
    assert collect_by_key(job.catch_up(), "item_id")["ONE-SIZE"].verdict == "review"


def test_size_with_offsetting_quantities_counts_as_in_stock_as_in_batch_report(
    inbox, example_dir, output
):
    params = replace(PARAMS, sizes_need_units=True)
    tables = inbox.tables("stock_daily", others=example_dir)
    for size, qty in (("S", 5), ("S", -5), ("M", 50)):
        row = {
            "marketplace": "alpha",
            "item_id": "HEALTHY",
            "dt": params.period.end,
            "size": size,
            "qty": qty,
        }
        inbox.land("stock_daily", row)
    params = replace(params, min_coverage_pct=50)
    verdicts = (
        ItemVerdictStream(tables, output, params)
        .catch_up()
        .select("item_id", "eligible", "verdict")
    )
    assert collect_by_key(verdicts, "item_id")["HEALTHY"].eligible == 1
    assert_same_rows(
        verdicts.collect(),
        item_verdicts(inbox.spark, tables, params).select(*verdicts.columns).collect(),
    )


def test_new_file_with_missing_column_fails_stream(inbox, output):
    query = LatestStockStream(inbox.tables("stock_daily"), output).start(
        every="100 milliseconds"
    )
    try:
        arrow_table = make_arrow_table(
            "stock_daily", [{"marketplace": "alpha", "item_id": "hat", "qty": 1}]
        )
        pq.write_table(arrow_table.drop_columns("dt"), inbox.root / "draft.parquet")
        (inbox.root / "draft.parquet").rename(
            inbox.root / "stock_daily" / "landed.parquet"
        )
        with pytest.raises(Exception, match="stock_daily lacks required columns: dt"):
            query.awaitTermination(60)
    finally:
        query.stop()


def test_lower_page_number_is_counted_but_does_not_overwrite_card(inbox, output):
    job = CardStream(inbox.tables("card_pages"), output, files_per_batch=1)
    inbox.land("card_pages", make_page(5, {7: 4}))
    # The second page is intentionally truncated.
    inbox.land(
        "card_pages", make_page(2, {7: 9}), {**make_page(3, {}), "body": '{"cards": ['}
    )
    assert job.catch_up().drop("created_at").collect() == [(7, 5, 4, 2)]
    assert job.quarantine.read().select("page_no", "reason").collect() == [
        (3, "unreadable")
    ]


def test_acquiring_fee_is_pending_until_delivery(inbox, output):
    job = AcquiringReleaseStream(inbox.tables("settlements"), output)

    def ingest(*operations):
        inbox.land("settlements", *operations)
        return job.catch_up().select("status", "released_at").collect()

    assert ingest(
        make_operation(1, "acquiring", "p", 2),
        make_operation(2, "delivered", "other", 0),
    ) == [("pending", None)]
    assert ingest(make_operation(3, "delivered", "p", 300)) == [
        ("released", START + timedelta(300))
    ]
    assert ingest(make_operation(4, "delivered", "p", 1)) == [
        ("released", START + timedelta(2))
    ]


def test_matching_retains_state_until_window_closes_then_evicts_it(
    inbox, output, caplog
):
    job = SettlementMatchingStream(inbox.tables("settlements", "postings"), output)

    def run_and_collect_state():
        job.catch_up()
        tables = job.matched.read(), job.waiting(), job.lines()
        return [sorted(row.posting_id for row in table.collect()) for table in tables]

    inbox.land(
        "settlements",
        make_operation(1, "delivered", "found", 0),
        make_operation(2, "delivered", "lost", 0),
    )
    inbox.land("postings", make_order_line("found", 14))
    assert run_and_collect_state() == [[], ["found", "lost"], ["found"]]

    inbox.land(
        "postings",
        make_order_line("found", 14),
        make_order_line("lost", 15),
        make_order_line("later", 60),
    )
    assert run_and_collect_state() == [
        ["found", "lost"],
        [],
        ["found", "later", "lost"],
    ]

    inbox.land("settlements", make_operation(3, "storage", None, 60))
    assert run_and_collect_state() == [["found", "lost"], [], ["later"]]
    assert sorted(job.result().collect()) == [
        (1, "found", 2, 20, 10),
        (2, "lost", 0, None, 22),
    ]
    assert "out of order" not in caplog.text

    inbox.land("postings", make_order_line("lost", 1))
    assert run_and_collect_state() == [["found", "lost"], [], ["later"]]
    assert "1 rows out of order" in caplog.text


def test_matching_writes_only_new_rows_until_compaction(inbox, output, monkeypatch):
    monkeypatch.setattr(
        "shelfpulse.streaming.job.VersionedTable",
        partial(VersionedTable, compact_after=3),
    )
    job = SettlementMatchingStream(
        inbox.tables("settlements", "postings"), output, files_per_batch=1
    )
    for operation_id, (posting_id, day_offset) in enumerate(
        (("first", 0), ("second", 1), ("third", 60))
    ):
        inbox.land(
            "settlements",
            make_operation(operation_id, "delivered", posting_id, day_offset),
        )
        inbox.land("postings", make_order_line(posting_id, day_offset))
    result = job.catch_up()
    assert sorted(result.collect()) == [
        (0, "first", 1, 10, 10),
        (1, "second", 1, 10, 10),
        (2, "third", 1, 10, 10),
    ]
    for table in ("waiting", "lines"):
        for folder, posting_id in (
            ("v00000001-changes", "second"),
            ("v00000002-whole", "third"),
        ):
            written_df = inbox.spark.read.parquet(f"{output}/{table}/{folder}-*")
            assert written_df.select("posting_id").collect() == [(posting_id,)]


def test_running_stream_picks_up_new_files(inbox, output):
    job = LatestStockStream(inbox.tables("stock_daily"), output)
    query = job.start(every="100 milliseconds")
    stock_levels = []
    try:
        for day, qty in ((2, 6), (2, 6), (1, 50), (3, 1)):
            inbox.land(
                "stock_daily",
                {
                    "marketplace": "alpha",
                    "item_id": "hat",
                    "dt": date(2026, 4, day),
                    "qty": qty,
                },
            )
            query.processAllAvailable()
            stock_levels += job.result().select("stock_qty", "below_minimum").collect()
    finally:
        query.stop()
    assert stock_levels == [(6, True), (12, False), (12, False), (1, True)]
