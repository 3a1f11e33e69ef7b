"""Tests for incremental, repeated and interrupted ingestion and backfill runs, and for the smaller export jobs."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfpulse import Tables
from shelfpulse.jobs.backfill import backfill_reports, read_history
from shelfpulse.jobs.exports import facet_table, refresh_facet_values
from shelfpulse.jobs.ingest import CostStore, FunnelStore, StockStore
from shelfpulse.jobs.progress import CommitLog
from shelfpulse.plans.common import FIRST_RUN_DATE, PARAMS
from shelfpulse.plans.registry import build_reference_sql
from shelfpulse.plans.report.queries import catalog_metrics, manager_worklist
from shelfpulse.sources.stores import PartitionedTable
from tests.awkward import LAST_DAY, LOAD_TIMES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    read_rows_from_files,
    count_scanned_rows,
    make_source_df,
    stopped_at,
)


def test_funnel_loads_are_ingested_exactly_once(spark, awkward_dir, output):
    funnel_df = Tables(spark, awkward_dir)["funnel_daily"]
    loaded_at = F.col("loaded_at")
    store = FunnelStore(spark, output)
    store.ingest(funnel_df.filter(loaded_at <= LOAD_TIMES[6]))
    initial_count = store.stored().count()
    initial_files = list_data_files(f"{output}/funnel")

    with stopped_at(CommitLog, "commit"):
        store.ingest(funnel_df)
    assert store.stored().count() == initial_count
    store.ingest(
        funnel_df.filter((loaded_at == LOAD_TIMES[0]) & (F.col("impressions") > 400))
    )
    store.ingest(funnel_df)
    assert list_data_files(f"{output}/funnel") > initial_files

    files_before_rerun = list_data_files(output)
    FunnelStore(spark, output).ingest(funnel_df)
    assert list_data_files(output) == files_before_rerun
    assert_matches_sql(
        store.summary(), awkward_dir, build_reference_sql("funnel_ingest")
    )
    assert_same_rows(
        store.stored().union(store.rejected().drop("reason")).collect(),
        funnel_df.collect(),
    )
    assert {row.reason for row in store.rejected().collect()} == {
        "missing dt",
        "missing listing_id",
    }


@pytest.mark.parametrize(
    ("store", "table"), [(FunnelStore, "funnel_daily"), (StockStore, "stock_daily")]
)
def test_ingest_scans_source_twice(spark, example_dir, output, store, table):
    source_df = Tables(spark, example_dir)[table]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    store(spark, output).ingest(source_df.mapInArrow(count_rows, source_df.schema))
    assert rows_read.value == 2 * source_df.count()


def test_stock_reload_replaces_only_matching_snapshots(spark, output):
    def make_snapshot_df(**items_by_marketplace):
        rows = [
            {
                "marketplace": marketplace,
                "dt": LAST_DAY,
                "item_id": item_id,
                "size": "xl ",
                "qty": 1,
            }
            for marketplace, item_ids in items_by_marketplace.items()
            for item_id in item_ids
        ]
        return make_source_df(spark, "stock_daily", rows)

    store = StockStore(spark, output)
    store.ingest(
        make_snapshot_df(
            alpha=["old", None], beta=["kept ", "kept"], gamma=["withdrawn"]
        )
    )
    with stopped_at(CommitLog, "commit"):
        store.ingest(make_snapshot_df(alpha=["half done"], beta=["half done"]))
    assert {row.item_id for row in store.stored().collect()} == {
        "OLD",
        "KEPT",
        "WITHDRAWN",
    }
    beta_files = list_data_files(
        f"{output}/stock/status=stored/marketplace=beta/dt={LAST_DAY}"
    )
    store.ingest(make_snapshot_df(alpha=["new"], gamma=[" "]))

    stored_rows = store.stored().select("marketplace", "item_id", "size").collect()
    assert_same_rows(
        stored_rows,
        [("alpha", "NEW", "XL"), ("beta", "KEPT", "XL"), ("beta", "KEPT", "XL")],
    )
    assert store.rejected().select("marketplace", "reason").collect() == [
        ("gamma", "empty item_id")
    ]
    assert (
        list_data_files(f"{output}/stock/status=stored/marketplace=beta/dt={LAST_DAY}")
        == beta_files
    )


def test_stock_reloads_do_not_increase_scanned_rows(
    spark, example_dir, output, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    last_day_df = Tables(spark, example_dir)["stock_daily"].filter(
        F.col("dt") == LAST_DAY
    )
    stock_df = last_day_df.union(last_day_df.withColumn("dt", F.date_sub("dt", 1)))
    store = StockStore(spark, output)
    for load_df in (stock_df, last_day_df, last_day_df, last_day_df):
        store.ingest(load_df)
        assert (
            count_scanned_rows(store.stored(), f"{output}/stock")
            == stock_df.filter("item_id IS NOT NULL").count()
            > 0
        )


def test_cost_history_is_independent_of_load_order(spark, awkward_dir, output):
    costs_df = Tables(spark, awkward_dir)["unit_costs"]
    newest_df, middle_df, oldest_df = (
        costs_df.filter(F.col("loaded_at") == loaded_at) for loaded_at in LOAD_TIMES[:3]
    )
    store = CostStore(spark, output)
    store.ingest(middle_df)
    with stopped_at(PartitionedTable, "replace_partitions", call=2):
        store.ingest(newest_df)
    store.ingest(newest_df)
    store.ingest(oldest_df)
    assert_matches_sql(
        store.stored(), awkward_dir, build_reference_sql("cost_history_merge")
    )

    files_before_rerun = list_data_files(f"{output}/costs")
    store.ingest(costs_df)
    assert list_data_files(f"{output}/costs") == files_before_rerun
    assert (
        store.rejected().count()
        == costs_df.filter("partner IS NULL OR dt IS NULL").count()
    )


def test_backfill_resumes_from_uncommitted_dates(spark, awkward_dir, output):
    tables = Tables(spark, awkward_dir)
    with stopped_at(CommitLog, "commit", call=2):
        backfill_reports(tables, PARAMS, FIRST_RUN_DATE, output, weeks_per_batch=7)
    assert read_history(spark, output).agg(F.max("report_date")).first()[0] == date(
        2026, 3, 23
    )
    committed_files = list_data_files(f"{output}/history/report_date=2026-03-23")

    history_df = backfill_reports(tables, PARAMS, FIRST_RUN_DATE, output)
    assert_matches_sql(
        history_df, awkward_dir, build_reference_sql("weekly_report_backfill")
    )
    assert (
        list_data_files(f"{output}/history/report_date=2026-03-23") == committed_files
    )

    files_before_rerun = list_data_files(output)
    backfill_reports(tables, PARAMS, FIRST_RUN_DATE, output)
    assert list_data_files(output) == files_before_rerun


def test_backfill_replaces_only_target_date_after_interrupted_rerun(
    spark, example_dir, output
):
    tables = Tables(spark, example_dir)
    no_match_params = replace(PARAMS, filters={"brand": ["none"]})
    assert backfill_reports(tables, PARAMS, date(2026, 4, 6), output).count() == 8
    with stopped_at(CommitLog, "commit"):
        backfill_reports(tables, PARAMS, PARAMS.run_date, output, rerun=True)
    assert (
        backfill_reports(tables, no_match_params, PARAMS.run_date, output).count() == 0
    )
    assert read_history(spark, output).select("report_date", "item_id").collect() == [
        (date(2026, 4, 6), "HEALTHY")
    ]


def test_backfill_recomputes_when_settings_change(spark, example_dir, output):
    def backfill_and_count_eligible(**overrides) -> int:
        history_df = backfill_reports(
            Tables(spark, example_dir),
            replace(PARAMS, **overrides),
            PARAMS.run_date,
            output,
        )
        return history_df.filter("eligible = 1").count()

    assert [
        backfill_and_count_eligible(),
        backfill_and_count_eligible(min_stock=10**9),
    ] == [4, 0]


def test_facet_refresh_overwrites_values_and_records_timestamp(
    spark, awkward_dir, example_dir, output
):
    refresh_facet_values(Tables(spark, awkward_dir), output, datetime(2026, 4, 1))
    refresh_facet_values(
        Tables(spark, example_dir), output, datetime(2026, 4, 2, 8, 30)
    )
    saved_rows = facet_table(spark, output).read().collect()
    assert Counter(row.facet for row in saved_rows) == {
        "product_group": 4,
        "group_owner": 1,
    }
    assert {row.refreshed_at for row in saved_rows} == {datetime(2026, 4, 2, 8, 30)}


def test_catalog_metrics_are_written_in_item_order(
    spark, awkward_dir, output, as_on_a_cluster
):
    item_ids = [
        row.item_id
        for row in catalog_metrics(spark, awkward_dir, output=output).collect()
    ]
    assert [
        row["item_id"] for row in read_rows_from_files(f"{output}/catalog_metrics")
    ] == sorted(item_ids)


def test_writes_one_worklist_per_manager_in_priority_order(
    spark, sample_dir, output, as_on_a_cluster
):
    row_counts = Counter(
        row.manager
        for row in manager_worklist(spark, sample_dir, output=output).collect()
    )
    worklists = [
        read_rows_from_files(folder) for folder in Path(output).rglob("list=*")
    ]
    assert len(worklists) == len(row_counts) > 1
    for rows in worklists:
        [manager] = {row["manager"] for row in rows}
        assert [row["priority"] for row in rows] == list(
            range(1, row_counts[manager] + 1)
        )
