"""The base table for price and margin analysis, with one row per item and day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.money import round_money
from shelfpulse.functions.rates import safe_divide
from shelfpulse.functions.sums import total, totals
from shelfpulse.operators import sales
from shelfpulse.operators.costs import net_cost
from shelfpulse.operators.funnel import COUNTERS
from shelfpulse.operators.joins import broadcast_if_small, lookup_join, drop_null_keys
from shelfpulse.operators.stock import clean_stock
from shelfpulse.operators.tasks import repartition_by_keys
from shelfpulse.workspace import materialize

_KEYS = ("item_id", "dt")
_AMOUNTS = ("net_payout", "logistics")
_FORWARD_FILL_COLUMNS = ("price", "unit_cost")


def _traffic(funnel: DataFrame, listing_items: DataFrame) -> DataFrame:
    has_orders = F.col("orders") > 0
    by_listing = drop_null_keys(funnel, "listing_id", "dt").select(
        "listing_id",
        "dt",
        *COUNTERS,
        F.when(has_orders, F.col("orders")).alias("priced_orders"),
        F.when(has_orders, F.col("order_amount")).alias("order_amount"),
    )
    return lookup_join(by_listing, listing_items, "listing_id", "inner").drop(
        "listing_id"
    )


def item_days(
    funnel: DataFrame,
    listing_items: DataFrame,
    stock: DataFrame,
    ledger: DataFrame,
    cost_history: DataFrame,
) -> DataFrame:
    """Aggregate traffic, sales and stock per item and active day, with the price and cost in effect on that day.

    All inputs must belong to one marketplace. They are unioned and aggregated in one shuffle, so the window that
    forward-fills prices and costs holds one row per day. On a day with no snapshot, ``stock_qty`` is null instead of 0.
    """
    transactions = ledger.select(
        "item_id",
        F.col("sale_date").alias("dt"),
        sales.signed_units().alias("net_units"),
        sales.signed_payout().alias("net_payout"),
        "logistics",
    )
    costs = cost_history.select(*_KEYS, net_cost().alias("unit_cost")).filter(
        F.col("unit_cost") > 0
    )
    sources = (
        _traffic(funnel, listing_items),
        clean_stock(stock).select(*_KEYS, "qty"),
        transactions,
        costs,
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
    row_count = reduce(
        DataFrame.union,
        (df.select("dt") for df in (funnel, stock, transactions, costs)),
    ).count()
    daily = (
        repartition_by_keys(drop_null_keys(unioned, *_KEYS), row_count, *_KEYS)
        .groupBy(*_KEYS)
        .agg(
            *totals(*COUNTERS, "net_units", "qty"),
            *(round_money(total(name)).alias(name) for name in _AMOUNTS),
            safe_divide(
                F.sum("order_amount").cast("double"), F.sum("priced_orders")
            ).alias("price"),
            F.max("unit_cost").alias("unit_cost"),
            F.max(F.col("unit_cost").isNull()).alias("has_activity"),
        )
    )

    fill_window = (
        Window.partitionBy("item_id")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fill_exprs = {
        name: F.last(name, ignorenulls=True).over(fill_window)
        for name in _FORWARD_FILL_COLUMNS
    }
    daily = repartition_by_keys(daily, row_count, "item_id").withColumns(fill_exprs)
    snapshot_dates = materialize(
        stock.select("dt", F.lit(True).alias("has_snapshot")).distinct()
    )
    stock_qty = F.when(F.col("has_snapshot"), F.col("qty")).alias("stock_qty")
    joined = lookup_join(
        daily.filter("has_activity"), broadcast_if_small(snapshot_dates), "dt"
    )
    return joined.select(
        *_KEYS, *COUNTERS, "net_units", *_AMOUNTS, stock_qty, *_FORWARD_FILL_COLUMNS
    )
