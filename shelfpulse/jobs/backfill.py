"""Backfill weekly reports in batches into a single history table."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.jobs.progress import CommitLog, with_batch_columns
from shelfpulse.operators.history import report_history
from shelfpulse.params import ReportParams, get_weekly_dates
from shelfpulse.sources.frames import create_local_df
from shelfpulse.sources.schemas import DATE, INT, LONG, TEXT, columns, extend_schema
from shelfpulse.sources.stores import PartitionedTable
from shelfpulse.sources.tables import Tables

log = logging.getLogger(__name__)

HISTORY_SCHEMA = columns(
    report_date=DATE,
    item_id=TEXT,
    listing_id=LONG,
    product_group=TEXT,
    impressions=LONG,
    clicks=LONG,
    orders=LONG,
    stock_qty=LONG,
    eligible=INT,
    verdict=TEXT,
    group_verdict=TEXT,
)
_REPORT_DATE_SCHEMA = columns(report_date=DATE)


def _open_history_tables(
    spark: SparkSession, output: str
) -> tuple[PartitionedTable, CommitLog]:
    history_table = PartitionedTable(
        spark,
        f"{output}/history",
        with_batch_columns(HISTORY_SCHEMA),
        _REPORT_DATE_SCHEMA.names,
    )
    return history_table, CommitLog(
        spark,
        f"{output}/history_progress",
        extend_schema(_REPORT_DATE_SCHEMA, settings=TEXT),
        _REPORT_DATE_SCHEMA.names,
    )


def _serialize_settings(params: ReportParams) -> str:
    """Serialize all report parameters except the run date to canonical JSON for comparison."""
    filters = {
        facet: sorted(values) for facet, values in params.filters.items() if values
    }
    return json.dumps(
        {**asdict(params), "run_date": None, "filters": filters},
        sort_keys=True,
        default=str,
    )


def read_history(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows for all committed report dates."""
    history_table, commit_log = _open_history_tables(spark, output)
    return commit_log.committed(history_table.read())


def backfill_reports(
    tables: Tables,
    params: ReportParams,
    first_run: date,
    output: str,
    rerun: bool = False,
    weeks_per_batch: int = 13,
) -> DataFrame:
    """Backfill weekly reports from ``first_run`` to the run date and return the rows for those weeks.

    Dates already committed with the same settings are skipped unless ``rerun`` is set. Each batch of weeks shares
    one pass over the sources, and an interrupted run loses at most one batch of work.
    """
    spark = tables.spark
    history_table, commit_log = _open_history_tables(spark, output)
    run_dates = {
        params.period_of(run_date).report_date: run_date
        for run_date in get_weekly_dates(first_run, params.run_date)
    }

    def create_dates_df(report_dates: list[date]) -> DataFrame:
        return create_local_df(
            spark, zip(report_dates), _REPORT_DATE_SCHEMA
        ).withColumn("settings", F.lit(_serialize_settings(params)))

    is_requested = F.col("report_date").isin(list(run_dates))
    settings = _serialize_settings(params)
    committed_settings = {
        row.report_date: row.settings
        for row in commit_log.finished().filter(is_requested).collect()
    }
    pending_dates = [
        report_date
        for report_date in run_dates
        if rerun or committed_settings.get(report_date) != settings
    ]
    if stale_dates := [
        report_date
        for report_date in pending_dates
        if report_date in committed_settings
    ]:
        commit_log.reopen(create_dates_df(stale_dates))
    log.info(
        "%d of %d report dates are still to be written",
        len(pending_dates),
        len(run_dates),
    )

    for start in range(0, len(pending_dates), weeks_per_batch):
        report_dates = pending_dates[start : start + weeks_per_batch]
        batch = commit_log.begin()
        batch_df = report_history(
            tables, params, [run_dates[report_date] for report_date in report_dates]
        )
        history_table.replace_partitions(batch.stamp(batch_df))
        commit_log.commit(create_dates_df(report_dates), batch)
    return read_history(spark, output).filter(is_requested)
