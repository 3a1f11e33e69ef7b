"""Streaming jobs that process all available input. Rerunning with the same ``output`` resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.params import ReportParams
from shelfpulse.plans.common import PARAMS, TableInput, open_tables
from shelfpulse.streaming.cards import CardStream
from shelfpulse.streaming.funnel import ItemVerdictStream, WeeklyFunnelStream
from shelfpulse.streaming.settlements import (
    AcquiringReleaseStream,
    SettlementMatchingStream,
)
from shelfpulse.streaming.stock import LatestStockStream
from shelfpulse.workspace import new_run_folder


def stream_weekly_funnel(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Maintain weekly funnel totals per listing, updating earlier weeks with late-arriving rows."""
    return WeeklyFunnelStream(
        open_tables(spark, data), output or new_run_folder(spark, "stream")
    ).catch_up()


def stream_item_verdicts(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Update the period's item verdicts as funnel and stock rows arrive."""
    return ItemVerdictStream(
        open_tables(spark, data), output or new_run_folder(spark, "stream"), params
    ).catch_up()


def stream_card_upsert(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Upsert each listing's latest card data as new pages arrive."""
    return CardStream(
        open_tables(spark, data), output or new_run_folder(spark, "stream")
    ).catch_up()


def stream_latest_stock(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Maintain each item's latest stock level from partial and out-of-order snapshots."""
    return LatestStockStream(
        open_tables(spark, data), output or new_run_folder(spark, "stream")
    ).catch_up()


def stream_settlement_matching(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Join deliveries to late-arriving order lines to get the VAT rate and cost of goods."""
    return SettlementMatchingStream(
        open_tables(spark, data), output or new_run_folder(spark, "stream")
    ).catch_up()


def stream_acquiring_release(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Buffer each card-acquiring fee until its posting's delivery event arrives, then emit it once."""
    return AcquiringReleaseStream(
        open_tables(spark, data), output or new_run_folder(spark, "stream")
    ).catch_up()
