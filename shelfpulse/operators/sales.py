"""Sales, return and fee metrics from the main marketplace's ledger and the third marketplace's order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import week_start
from shelfpulse.functions.money import VAT, Vat, ex_vat, round_money
from shelfpulse.functions.rates import safe_divide
from shelfpulse.functions.sums import coalesce_zero, total
from shelfpulse.functions.text import clean_code
from shelfpulse.params import THIRD_MARKETPLACE

SALE, RETURN = "sale", "return"
DELIVERED_STATUS = "delivered"


def is_sale() -> Column:
    return F.col("doc_type") == SALE


def is_return() -> Column:
    return F.col("doc_type") == RETURN


def signed_units() -> Column:
    """Return ``qty`` for sales, ``-qty`` for returns, and 0 for fees regardless of their quantity."""
    return coalesce_zero(
        F.when(is_sale(), F.col("qty")).when(is_return(), -F.col("qty"))
    )


def signed_payout() -> Column:
    """Return the signed seller payout. The ledger records returns as positive amounts and fees as negative."""
    return F.when(is_return(), -F.col("payout")).otherwise(F.col("payout"))


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Normalize item ids and add each document's ``week_start``."""
    return ledger.withColumns(
        {"item_id": clean_code("item_id"), "week_start": week_start("sale_date")}
    )


def _unit_totals() -> list[Column]:
    return [
        total("qty", is_sale()).alias("sold_units"),
        total("qty", is_return()).alias("returned_units"),
    ]


def net_units(ledger: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute units sold minus units returned."""
    units = ledger.groupBy(*by).agg(*_unit_totals())
    return units.withColumn("net_units", F.col("sold_units") - F.col("returned_units"))


def net_gmv(ledger: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute GMV net of returns. ``retail_price`` is the document total, not a unit price."""
    sales_gmv = total("retail_price", is_sale())
    returns_gmv = total("retail_price", is_return())
    return ledger.groupBy(*by).agg(
        round_money(sales_gmv).alias("sales_gmv"),
        round_money(returns_gmv).alias("returns_gmv"),
        round_money(sales_gmv - returns_gmv).alias("net_gmv"),
    )


def avg_daily_price(ledger: DataFrame) -> DataFrame:
    """Compute the average selling price per item and day; null if the units sold total zero."""
    avg_price = safe_divide(total("retail_price").cast("double"), total("qty"))
    daily_sales = ledger.filter(is_sale()).groupBy("sale_date", "item_id")
    return daily_sales.agg(total("qty").alias("units"), avg_price.alias("avg_price"))


def commission(ledger: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the marketplace commission, including VAT, over all documents. It is not refunded on returns."""
    commission_x100 = total(F.col("discounted_price") * F.col("commission_pct"))
    return ledger.groupBy(*by).agg(
        round_money(total("discounted_price")).alias("commission_base"),
        round_money(commission_x100 / 100).alias("commission"),
    )


def sales_by_warehouse(ledger: DataFrame) -> DataFrame:
    """Aggregate units, payout and logistics cost per shipping warehouse."""
    return ledger.groupBy("warehouse").agg(
        F.count("*").alias("row_count"),
        *_unit_totals(),
        round_money(total(signed_payout())).alias("net_payout"),
        round_money(total("logistics")).alias("logistics"),
    )


def aggregate_ledger_fees(
    ledger: DataFrame, by: Sequence[str], vat: Vat = VAT
) -> DataFrame:
    """Sum logistics charges and payout deductions over fee documents, which have a null or blank ``doc_type``."""
    logistics = round_money(total("logistics"))
    withheld = round_money(-total("payout"))
    return (
        ledger.filter(F.coalesce(F.trim("doc_type"), F.lit("")) == "")
        .groupBy(*by)
        .agg(
            F.count("*").alias("fee_count"),
            logistics.alias("logistics"),
            withheld.alias("withheld"),
            round_money(logistics + withheld).alias("fees_gross"),
            ex_vat(logistics + withheld, vat).alias("fees_net"),
        )
    )


def filter_delivered_lines(
    postings: DataFrame, marketplace: str = THIRD_MARKETPLACE
) -> DataFrame:
    """Return delivered order lines, which count as sales on a marketplace that has no ledger."""
    return postings.filter(
        (F.col("marketplace") == marketplace) & (F.col("status") == DELIVERED_STATUS)
    )


def delivered_sales(
    postings: DataFrame, by: Sequence[str], marketplace: str = THIRD_MARKETPLACE
) -> DataFrame:
    """Count delivered order lines and sum their unit prices."""
    grouped = filter_delivered_lines(postings, marketplace).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("sale_count"),
        round_money(total("unit_price")).alias("sales_amount"),
    )
