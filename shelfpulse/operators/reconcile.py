"""Reconciliation checks between the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import week_start
from shelfpulse.functions.money import round_money
from shelfpulse.functions.rates import safe_divide
from shelfpulse.functions.sums import total, totals
from shelfpulse.functions.text import clean_code
from shelfpulse.operators.joins import drop_null_keys
from shelfpulse.operators.sales import DELIVERED_STATUS, is_sale
from shelfpulse.operators.settlements import DELIVERED, RETURNED, REVERSED, is_operation
from shelfpulse.params import MAIN_MARKETPLACE, SECOND_MARKETPLACE
from shelfpulse.sources.tables import Tables

MATURE_AFTER_DAYS = 7
UNIT_TOLERANCE = Decimal("0.005")
AGREED = "agreed"


def join_coverage(
    left: DataFrame, right: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count and share of ``left`` rows whose join key exists in ``right``. Null keys never match."""
    left_counts = left.groupBy(*keys, *by).agg(F.count("*").alias("rows"))
    right_keys = right.select(*keys).distinct().withColumn("matched", F.lit(True))
    match_counts = (
        left_counts.join(right_keys, list(keys), "left")
        .groupBy(*by)
        .agg(
            total("rows").alias("left_count"),
            total("rows", F.col("matched")).alias("matched_count"),
        )
    )
    return match_counts.withColumn(
        "match_share", safe_divide("matched_count", "left_count")
    )


def source_coverage(tables: Tables) -> DataFrame:
    """Compute :func:`join_coverage` for traffic to listings, stock and sales to the catalog, and items to costs."""

    def select_item_ids(df: DataFrame) -> DataFrame:
        return df.select(clean_code("item_id").alias("item_id"))

    def get_listings(marketplace: str) -> DataFrame:
        return tables["listings"].filter(F.col("marketplace") == marketplace)

    catalog = select_item_ids(tables["assortment"])
    coverage = {
        "funnel_listing": join_coverage(
            tables["funnel_daily"], get_listings(MAIN_MARKETPLACE), ["listing_id"]
        ),
        "stock_item": join_coverage(
            select_item_ids(tables["stock_daily"]), catalog, ["item_id"]
        ),
        "ledger_item": join_coverage(
            select_item_ids(tables["sale_ledger"]), catalog, ["item_id"]
        ),
    }
    for marketplace in (MAIN_MARKETPLACE, SECOND_MARKETPLACE):
        listed_items = drop_null_keys(
            select_item_ids(get_listings(marketplace)), "item_id"
        ).distinct()
        items_with_cost = select_item_ids(
            tables["unit_costs"].filter(F.col("partner") == marketplace)
        )
        coverage[f"{marketplace}_cost"] = join_coverage(
            listed_items, items_with_cost, ["item_id"]
        )
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias("link"), "*") for name, df in coverage.items()),
    )


def posting_match_by_age(
    settlements: DataFrame, postings: DataFrame, as_of: date
) -> DataFrame:
    """Return the share of operations with matching order lines by age, to show when revenue figures stabilize."""
    operation_ages = drop_null_keys(settlements, "posting_id", "operation_date").select(
        "posting_id", F.datediff(F.lit(as_of), "operation_date").alias("age_days")
    )
    return join_coverage(
        operation_ages, postings, ["posting_id"], by=["age_days"]
    ).select(
        "age_days",
        (F.col("age_days") > MATURE_AFTER_DAYS).alias("is_mature"),
        F.col("left_count").alias("operation_count"),
        "matched_count",
        "match_share",
    )


def funnel_ledger_reconciliation(
    funnel: DataFrame, listing_items: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compare funnel buyouts with units sold in the ledger, per item and week."""
    keys = ["item_id", "week_start"]
    listing_weeks = funnel.groupBy("listing_id", week_start("dt").alias("week_start"))
    listing_buyouts = listing_weeks.agg(total("buyouts").alias("funnel_units"))
    funnel_units = listing_buyouts.join(listing_items, "listing_id").select(
        *keys, "funnel_units"
    )
    ledger_units = ledger.filter(is_sale()).select(
        *keys, F.col("qty").alias("ledger_units")
    )
    difference = F.col("ledger_units") - F.col("funnel_units")
    within_tolerance = (difference == 0) | (
        F.abs(difference) < F.col("funnel_units") * UNIT_TOLERANCE
    )
    return (
        drop_null_keys(
            funnel_units.unionByName(ledger_units, allowMissingColumns=True), *keys
        )
        .groupBy(*keys)
        .agg(*totals("funnel_units", "ledger_units"))
        .withColumns({"difference": difference, "agrees": within_tolerance})
    )


def posting_reconciliation(
    postings: DataFrame,
    settlements: DataFrame,
    as_of: date,
    marketplace: str = SECOND_MARKETPLACE,
) -> DataFrame:
    """Compare the value of each posting's delivered lines with its settled amount and assign an ``outcome``.

    The two sides are unioned and aggregated to avoid the row fan-out of a many-to-many join.
    """
    line_amount = F.when(
        F.col("status") == DELIVERED_STATUS,
        round_money(F.col("unit_price") * F.col("qty")),
    )
    lines = postings.filter(F.col("marketplace") == marketplace).select(
        "posting_id",
        F.col("order_date").alias("day"),
        F.lit(1).alias("line_count"),
        line_amount.alias("due"),
    )
    operations = settlements.filter(is_operation(DELIVERED, RETURNED, REVERSED)).select(
        "posting_id",
        F.col("operation_date").alias("day"),
        F.lit(1).alias("operation_count"),
        "accrual",
    )
    due_amount = round_money(total("due"))
    settled_amount = round_money(total("accrual"))
    outcome = (
        F.when(total("line_count") == 0, "no_order")
        .when(settled_amount == due_amount, AGREED)
        .when(total("operation_count") == 0, "unsettled")
        .otherwise("mismatch")
    )
    return (
        drop_null_keys(
            lines.unionByName(operations, allowMissingColumns=True), "posting_id"
        )
        .groupBy("posting_id")
        .agg(
            *totals("line_count", "operation_count"),
            due_amount.alias("due_amount"),
            settled_amount.alias("settled_amount"),
            round_money(settled_amount - due_amount).alias("difference"),
            outcome.alias("outcome"),
            F.max("day").alias("last_date"),
            (F.datediff(F.lit(as_of), F.max("day")) > MATURE_AFTER_DAYS)
            .eqNullSafe(True)
            .alias("is_mature"),
        )
    )


def posting_exceptions(reconciliation: DataFrame) -> DataFrame:
    """Return postings that still do not reconcile after the grace period for late-arriving rows."""
    return reconciliation.filter(F.col("is_mature") & (F.col("outcome") != AGREED))
