"""Margin and sales volume metrics that combine several ledgers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.money import VAT, Vat, ex_vat, round_money
from shelfpulse.functions.sums import total, totals
from shelfpulse.functions.text import clean_code
from shelfpulse.operators import sales, settlements
from shelfpulse.operators.costs import cost_with_vat
from shelfpulse.operators.joins import lookup_join, drop_null_keys
from shelfpulse.operators.settlements import (
    ACQUIRING,
    PROMOTION,
    GroupBy,
    goods_sign,
    is_operation,
)
from shelfpulse.params import MAIN_MARKETPLACE, SECOND_MARKETPLACE, THIRD_MARKETPLACE


def item_margin(
    ledger: DataFrame, cost_history: DataFrame, vat: Vat = VAT
) -> DataFrame:
    """Compute each item's margin excluding VAT: payouts minus logistics and the cost of goods as of the sale date.

    Transactions and costs are aggregated to one row per item and day, and the last known cost is forward-filled
    over those rows. The margin is null if any unit was sold or returned before the item's first known cost.
    """
    transactions = ledger.select(
        "item_id",
        F.col("sale_date").alias("dt"),
        F.lit(1).alias("documents"),
        sales.signed_units().alias("units"),
        sales.signed_payout().alias("payout"),
        "logistics",
    )
    costs = cost_history.select(
        "item_id", "dt", cost_with_vat(vat).alias("cost")
    ).filter(F.col("cost") > 0)
    daily = (
        drop_null_keys(
            transactions.unionByName(costs, allowMissingColumns=True), "item_id"
        )
        .groupBy("item_id", "dt")
        .agg(
            *totals("documents", "units", "payout", "logistics"),
            F.count_if(F.col("units") != 0).alias("moving_rows"),
            F.max("cost").alias("cost"),
        )
    )
    fill_window = (
        Window.partitionBy("item_id")
        .orderBy(F.asc_nulls_first("dt"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_costs = daily.withColumn(
        "cost", F.last("cost", ignorenulls=True).over(fill_window)
    ).filter(F.col("documents") > 0)

    payout = round_money(total("payout"))
    logistics = round_money(total("logistics"))
    goods_cost = total(F.col("units") * F.col("cost"))
    missing_cost_count = total("moving_rows", F.col("cost").isNull())
    return with_costs.groupBy("item_id").agg(
        total("units").alias("net_units"),
        payout.alias("net_payout"),
        logistics.alias("logistics"),
        missing_cost_count.alias("uncosted_rows"),
        ex_vat(goods_cost, vat).alias("goods_cost"),
        F.when(
            missing_cost_count == 0, ex_vat(payout - logistics - goods_cost, vat)
        ).alias("margin"),
    )


def settlement_profit(
    operations: DataFrame, postings: DataFrame, group_by: GroupBy, vat: Vat = VAT
) -> DataFrame:
    """Compute second marketplace revenue minus commission, acquiring, promotion and goods costs, all excluding VAT."""
    deliveries = settlements.get_first_deliveries(operations)
    posting_lookup = settlements.aggregate_posting_totals(postings, vat).join(
        deliveries, "posting_id", "full"
    )
    is_recognized_fee = is_operation(ACQUIRING) & F.col("delivered_at").isNotNull()
    aggregated = (
        lookup_join(operations, posting_lookup, "posting_id")
        .groupBy(*group_by)
        .agg(
            settlements.net_revenue(vat).alias("revenue_net"),
            ex_vat(-total("commission"), vat).alias("commission_net"),
            ex_vat(-total("amount", is_recognized_fee), vat).alias("acquiring_net"),
            ex_vat(-total("amount", is_operation(PROMOTION)), vat).alias("promo_net"),
            round_money(total(goods_sign() * F.col("goods_cost"))).alias("goods_cost"),
            F.count_if((goods_sign() != 0) & F.col("line_count").isNull()).alias(
                "unmatched_count"
            ),
        )
    )
    expenses = (
        F.col("commission_net")
        + F.col("acquiring_net")
        + F.col("promo_net")
        + F.col("goods_cost")
    )
    return aggregated.withColumn("profit", round_money(F.col("revenue_net") - expenses))


def cross_marketplace_sales(
    ledger: DataFrame, operations: DataFrame, skus: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return each item's net units per marketplace and its top marketplace. Ties resolve to main, second, then third."""
    units = {
        MAIN_MARKETPLACE: ledger.filter(sales.is_sale() | sales.is_return()).select(
            "item_id", sales.signed_units()
        ),
        SECOND_MARKETPLACE: settlements.aggregate_settled_units(
            operations, skus
        ).select("item_id", "units"),
        THIRD_MARKETPLACE: sales.filter_delivered_lines(postings).select(
            clean_code("item_id"), "qty"
        ),
    }
    unit_cols = {marketplace: f"{marketplace}_units" for marketplace in units}
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            df.toDF("item_id", unit_cols[marketplace])
            for marketplace, df in units.items()
        ),
    )
    max_units = F.greatest(*unit_cols.values())
    best_marketplace = F.coalesce(
        *(
            F.when(F.col(name) == max_units, marketplace)
            for marketplace, name in unit_cols.items()
        )
    )
    by_item = (
        drop_null_keys(unioned, "item_id")
        .groupBy("item_id")
        .agg(*totals(*unit_cols.values()))
    )
    return by_item.withColumns(
        {
            "total_units": sum(map(F.col, unit_cols.values())),
            "best_marketplace": best_marketplace,
        }
    )
