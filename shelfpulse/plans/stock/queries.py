"""Queries for marketplace, depot and in-transit stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.exports import store_stock_sketches
from shelfpulse.jobs.ingest import StockStore
from shelfpulse.operators import placement, sketches, stock, supply
from shelfpulse.operators.assortment import barcode_sizes
from shelfpulse.operators.listings import primary_listing
from shelfpulse.operators.snapshot_health import check_snapshot_health
from shelfpulse.params import ReportParams
from shelfpulse.plans.common import PARAMS, TableInput, get_base_metrics, open_tables
from shelfpulse.workspace import new_run_folder


def _load_stock_store(
    spark: SparkSession, data: TableInput, output: str | None
) -> StockStore:
    store = StockStore(spark, output or new_run_folder(spark, "stock"))
    tables = open_tables(spark, data)
    store.refresh(tables.files("stock_daily") or tables["stock_daily"])
    return store


def stock_snapshot_ingest(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Ingest new and changed daily snapshots into one table with normalized keys, and report missing dates."""
    return _load_stock_store(spark, data, output).summary()


def stock_snapshot_audit(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Ingest new and changed snapshots, then audit the store for rows lost, duplicated or modified since ingestion."""
    return _load_stock_store(spark, data, output).audit()


def stock_snapshot_health(spark: SparkSession, data: TableInput) -> DataFrame:
    """Classify each warehouse snapshot as complete, truncated or duplicated, and count missing snapshots after it."""
    return check_snapshot_health(open_tables(spark, data)["stock_daily"])


def closing_stock(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Return units and sizes in stock per marketplace and item on the period's last day."""
    snapshots = stock.clean_stock(open_tables(spark, data)["stock_daily"])
    return stock.closing_stock(snapshots, params.period.end, by=["marketplace"]).drop(
        "stocked_labels"
    )


def stockout_spells(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Return each item's stockout intervals and the impressions received during each interval."""
    tables = open_tables(spark, data)
    intervals = stock.stockout_spells(tables["stock_daily"], params.marketplace)
    primary_listings = primary_listing(tables["listings"], params.marketplace)
    return stock.add_interval_impressions(
        intervals, primary_listings, tables["funnel_daily"]
    )


def warehouse_stock_placement(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Compute the stock surplus or deficit per item and warehouse, based on the period's sales by warehouse."""
    tables = open_tables(spark, data)
    return placement.allocate_stock(
        placement.warehouse_units(
            tables["stock_daily"], tables["sale_ledger"], params.period
        )
    )


def stock_transfer_plan(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Plan transfers between warehouses to rebalance each item's stock according to demand."""
    return placement.plan_transfers(warehouse_stock_placement(spark, data, params))


def depot_stock_totals(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute total stock per item in the retailer's own depots."""
    return supply.aggregate_depot_stock(open_tables(spark, data)["dropped_files"])


def depot_stock_by_type(spark: SparkSession, data: TableInput) -> DataFrame:
    """Aggregate stock and item counts by depot and storage type."""
    return supply.depot_stock_by_type(open_tables(spark, data)["dropped_files"])


def inbound_share(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute each region's share of units in transit to the marketplaces, per snapshot."""
    return supply.inbound_share(
        supply.parse_inbound_lines(open_tables(spark, data)["dropped_files"])
    )


def stock_days_of_cover(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Compute days of cover per item, with inbound and depot stock."""
    tables = open_tables(spark, data)
    files = tables["dropped_files"]
    inbound = supply.get_latest_inbound(files, params.marketplace)
    depot_stock = supply.aggregate_depot_stock(files)
    return supply.stock_days_of_cover(
        get_base_metrics(tables, params), inbound, depot_stock, params.period_days
    )


def missing_sizes(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Find active items' catalog sizes missing at the marketplace, with depot stock available for replenishment."""
    tables = open_tables(spark, data)
    return supply.missing_sizes(
        get_base_metrics(tables, params),
        barcode_sizes(tables["barcodes"], params.entity),
        stock.clean_stock(tables["stock_daily"], params.marketplace),
        supply.aggregate_depot_stock(tables["dropped_files"], by=["item_id", "size"]),
        params.period.end,
    )


def approx_stocked_items(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct stocked items over a trailing four-week window."""
    output = output or new_run_folder(spark, "stock")
    return sketches.estimate_trailing_stocked(
        store_stock_sketches(open_tables(spark, data)["stock_daily"], output)
    )
