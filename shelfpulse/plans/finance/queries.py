"""Queries for settlements, VAT, costs and profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.dates import week_start
from shelfpulse.jobs.exports import export_item_days
from shelfpulse.jobs.ingest import CostStore
from shelfpulse.operators import costs, profit, reconcile, settlements
from shelfpulse.operators.item_days import item_days
from shelfpulse.operators.listings import current_skus, primary_item
from shelfpulse.operators.sales import clean_ledger
from shelfpulse.params import MAIN_MARKETPLACE, SECOND_MARKETPLACE, ReportParams
from shelfpulse.plans.common import PARAMS, TableInput, open_tables
from shelfpulse.sources.sinks import write_output
from shelfpulse.sources.tables import Tables
from shelfpulse.workspace import materialize, new_run_folder

BY_DAY = ("operation_date",)


def _by_week() -> list[Column]:
    return [week_start("operation_date").alias("week_start")]


def _get_main_marketplace_costs(tables: Tables) -> DataFrame:
    return costs.retain_cost_history(
        tables["unit_costs"].filter(F.col("partner") == MAIN_MARKETPLACE)
    )


def settlement_net_units(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute daily net units delivered on the second marketplace, by the finance formula and excluding fees."""
    return settlements.settlement_net_units(
        open_tables(spark, data)["settlements"], BY_DAY
    )


def revenue_ex_vat(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute the second marketplace's daily revenue excluding VAT, using each order's VAT rate."""
    tables = open_tables(spark, data)
    return settlements.revenue_ex_vat(tables["settlements"], tables["postings"], BY_DAY)


def delivered_acquiring(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute daily card-acquiring fees for delivered postings."""
    return settlements.delivered_acquiring(
        open_tables(spark, data)["settlements"], BY_DAY
    )


def promo_ex_vat(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute weekly promotion spend on the second marketplace, including and excluding VAT."""
    return settlements.promo_ex_vat(open_tables(spark, data)["settlements"], _by_week())


def settlement_items(spark: SparkSession, data: TableInput) -> DataFrame:
    """Map each settlement line to the retailer's item and its market niche."""
    tables = open_tables(spark, data)
    return settlements.settlement_items(
        tables["settlements"], current_skus(tables["listings"])
    )


def posting_match_by_age(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Compute the settlement-to-order match rate by age."""
    tables = open_tables(spark, data)
    return reconcile.posting_match_by_age(
        tables["settlements"], tables["postings"], params.run_date
    )


def posting_reconciliation(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Reconcile the second marketplace's settlements with its orders per posting, and write the exceptions."""
    tables = open_tables(spark, data)
    reconciled = materialize(
        reconcile.posting_reconciliation(
            tables["postings"], tables["settlements"], params.run_date
        )
    )
    write_output(
        reconcile.posting_exceptions(reconciled),
        output or new_run_folder(spark, "postings"),
        "posting_exceptions",
    )
    return reconciled


def settlement_weekly_profit(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute weekly profit on the second marketplace, excluding VAT."""
    tables = open_tables(spark, data)
    return profit.settlement_profit(
        tables["settlements"], tables["postings"], _by_week()
    )


def unit_cost_ex_vat(
    spark: SparkSession, data: TableInput, partner: str = SECOND_MARKETPLACE
) -> DataFrame:
    """Return a marketplace's unit costs excluding VAT, derived from gross cost when net cost is missing."""
    return costs.unit_cost(open_tables(spark, data)["unit_costs"], partner)


def item_cost(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute the average and maximum unit cost excluding VAT per marketplace and item."""
    return costs.item_cost(
        costs.retain_cost_history(open_tables(spark, data)["unit_costs"])
    )


def cost_history_merge(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Merge cost loads into a history table to preserve them beyond the source's seven-day retention."""
    store = CostStore(spark, output or new_run_folder(spark, "costs"))
    store.ingest(open_tables(spark, data)["unit_costs"])
    return store.stored()


def item_margin(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compute operating margin per item on the main marketplace, using the cost of goods as of each sale date."""
    tables = open_tables(spark, data)
    return profit.item_margin(
        clean_ledger(tables["sale_ledger"]), _get_main_marketplace_costs(tables)
    )


def item_daily_mart(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Build the main marketplace's data mart of traffic, sales, stock, price and cost per item and day."""
    tables = open_tables(spark, data)
    daily_metrics = item_days(
        tables["funnel_daily"],
        primary_item(tables["listings"]),
        tables["stock_daily"].filter(F.col("marketplace") == MAIN_MARKETPLACE),
        clean_ledger(tables["sale_ledger"]),
        _get_main_marketplace_costs(tables),
    )
    return export_item_days(daily_metrics, output or new_run_folder(spark, "item-days"))
