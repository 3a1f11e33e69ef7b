"""Listing traffic queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.ingest import FunnelStore
from shelfpulse.operators import funnel, listings, sketches
from shelfpulse.params import ReportParams
from shelfpulse.plans.common import (
    PARAMS,
    PRICES_SINCE,
    TableInput,
    open_tables,
    get_period_traffic,
)
from shelfpulse.workspace import new_run_folder


def _load_funnel_store(
    spark: SparkSession, data: TableInput, output: str | None
) -> FunnelStore:
    store = FunnelStore(spark, output or new_run_folder(spark, "funnel"))
    tables = open_tables(spark, data)
    store.ingest(tables.files("funnel_daily") or tables["funnel_daily"])
    return store


def funnel_ingest(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Ingest new funnel rows into a date-partitioned table, quarantine invalid rows, and summarize the stored data."""
    return _load_funnel_store(spark, data, output).summary()


def funnel_load_audit(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Ingest new funnel rows, then audit each stored load for missing, duplicated or modified rows."""
    return _load_funnel_store(spark, data, output).audit()


def funnel_totals(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Aggregate all funnel metrics per listing over the report period, with rounded rates."""
    return funnel.funnel_totals(open_tables(spark, data)["funnel_daily"], params.period)


def daily_orders_price(
    spark: SparkSession, data: TableInput, since: date = PRICES_SINCE
) -> DataFrame:
    """Return daily orders and price paid per item, the time series used to estimate price elasticity."""
    tables = open_tables(spark, data)
    return funnel.daily_orders_price(
        tables["funnel_daily"], listings.listing_links(tables["listings"]), since
    )


def rolling_listing_rates(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Compute rolling seven-day rates per listing and flag rows where the click-through rate has halved."""
    funnel_df = open_tables(spark, data)["funnel_daily"]
    return funnel.rolling_listing_rates(
        funnel_df, params.period_days, params.min_impressions, params.outlier_factor
    )


def secondary_listing_traffic(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Return the traffic that the report excludes by counting only each item's lowest listing ID."""
    tables = open_tables(spark, data)
    links_df = listings.listing_links(tables["listings"], params.marketplace)
    return listings.secondary_listing_traffic(
        links_df, get_period_traffic(tables, params)
    )


def funnel_arrival_lag(spark: SparkSession, data: TableInput) -> DataFrame:
    """Measure the arrival lag of funnel data, to help choose a period cutoff that allows for late data."""
    return funnel.funnel_arrival_lag(open_tables(spark, data)["funnel_daily"])


def approx_rate_quartiles(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Compute approximate weekly quartiles of listing click-through and conversion rates."""
    weekly_df = funnel.weekly_funnel(open_tables(spark, data)["funnel_daily"])
    return sketches.estimate_rate_quartiles(weekly_df, params.min_impressions)
