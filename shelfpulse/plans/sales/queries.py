"""Queries for sales volumes and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import listings, profit, reconcile, sales, sketches
from shelfpulse.plans.common import TableInput, open_tables


def _load_clean_ledger(spark: SparkSession, data: TableInput) -> DataFrame:
    return sales.clean_ledger(open_tables(spark, data)["sale_ledger"])


def net_units(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute units sold net of returns on the main marketplace, per item and week."""
    return sales.net_units(_load_clean_ledger(spark, data), ["item_id", "week_start"])


def net_gmv(spark: SparkSession, data: TableInput) -> DataFrame:
    """Daily merchandise value on the main marketplace, net of returns."""
    return sales.net_gmv(_load_clean_ledger(spark, data), ["sale_date"])


def avg_daily_price(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute the average selling price per item and day."""
    return sales.avg_daily_price(_load_clean_ledger(spark, data))


def sales_commission(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute the main marketplace's commission per item, including VAT."""
    return sales.commission(_load_clean_ledger(spark, data), ["item_id"])


def sales_by_warehouse(spark: SparkSession, data: TableInput) -> DataFrame:
    """Aggregate units, payout and logistics cost by shipping warehouse on the main marketplace."""
    return sales.sales_by_warehouse(_load_clean_ledger(spark, data))


def ledger_fees_by_reason(spark: SparkSession, data: TableInput) -> DataFrame:
    """Aggregate the main marketplace's weekly fees by reason (e.g. storage or penalties), with and without VAT."""
    return sales.aggregate_ledger_fees(
        _load_clean_ledger(spark, data), ["week_start", "reason"]
    )


def approx_best_sellers(spark: SparkSession, data: TableInput) -> DataFrame:
    """Find approximate heavy hitters in the sales ledger without maintaining a counter for every item."""
    return sketches.find_best_sellers(_load_clean_ledger(spark, data))


def site_price(spark: SparkSession, data: TableInput) -> DataFrame:
    """Return the current customer-facing price of each offer on the second marketplace."""
    return listings.site_price(open_tables(spark, data)["listings"])


def delivered_sales(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute daily sales on the third marketplace from delivered order lines only."""
    return sales.delivered_sales(open_tables(spark, data)["postings"], ["order_date"])


def cross_marketplace_sales(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compare units sold per item across the three marketplaces."""
    tables = open_tables(spark, data)
    skus = listings.current_skus(tables["listings"])
    return profit.cross_marketplace_sales(
        _load_clean_ledger(spark, data), tables["settlements"], skus, tables["postings"]
    )


def funnel_ledger_reconciliation(spark: SparkSession, data: TableInput) -> DataFrame:
    """Reconcile buyout units in the funnel with units sold in the ledger, per item and week."""
    tables = open_tables(spark, data)
    primary_items = listings.primary_item(tables["listings"])
    return reconcile.funnel_ledger_reconciliation(
        tables["funnel_daily"], primary_items, _load_clean_ledger(spark, data)
    )
