"""Impute missing unit costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.rates import safe_divide
from shelfpulse.functions.sums import coalesce_zero, total
from shelfpulse.functions.text import normalize_key
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.sales import is_sale
from shelfpulse.workspace import materialize

# Hierarchy levels, broadest first. Each estimate is shrunk toward its parent's, which counts as PRIOR_ITEMS items.
LEVELS = ("department", "product_group")
PRIOR_ITEMS = 1.0


def selling_prices(ledger: DataFrame) -> DataFrame:
    """Compute each item's ``avg_price`` over sales with a positive quantity and price."""
    sales = ledger.filter(is_sale() & (F.col("qty") > 0) & (F.col("retail_price") > 0))
    return sales.groupBy("item_id").agg(
        safe_divide(F.sum("retail_price").cast("double"), F.sum("qty")).alias(
            "avg_price"
        )
    )


def _leave_one_out_totals(stats_col: str) -> tuple[Column, Column]:
    """Return the sum and count of the log cost shares in ``stats_col``, excluding the current row."""
    group_stats = F.col(stats_col)
    log_share = F.col("log_share")
    return (group_stats["sum"] - coalesce_zero(log_share)).cast("double"), group_stats[
        "items"
    ] - log_share.isNotNull().cast("int")


def impute_costs(items: DataFrame, prices: DataFrame, costs: DataFrame) -> DataFrame:
    """Estimate each sold item's cost as its price times the typical cost share of similar items.

    The log shares are summed as decimals, so an item's own value can be subtracted exactly. Its estimate
    is then independent of its own cost, so comparing the two is a leave-one-out validation of the model.
    """
    known_cost = F.when(F.col("avg_cost") > 0, F.col("avg_cost"))
    priced_items = materialize(
        items.join(prices, "item_id")
        .join(costs, "item_id", "left")
        .select(
            "item_id",
            "avg_price",
            known_cost.alias("known_cost"),
            F.log(known_cost / F.col("avg_price"))
            .cast("decimal(12,9)")
            .alias("log_share"),
            *(normalize_key(level).alias(level) for level in LEVELS),
        )
    )
    share_stats = F.struct(
        total("log_share").alias("sum"), F.count("log_share").alias("items")
    )
    items_with_stats = priced_items.withColumn(
        "overall", priced_items.agg(share_stats).scalar()
    )
    log_share = safe_divide(*_leave_one_out_totals("overall"))
    for level in LEVELS:
        items_with_stats = lookup_join(
            items_with_stats,
            priced_items.groupBy(level).agg(share_stats.alias(f"in_{level}")),
            level,
        )
        level_sum, level_count = _leave_one_out_totals(f"in_{level}")
        log_share = (level_sum + PRIOR_ITEMS * log_share) / (level_count + PRIOR_ITEMS)

    estimates = items_with_stats.select(
        "item_id",
        "avg_price",
        "known_cost",
        (F.col("avg_price") * F.exp(log_share)).alias("estimated_cost"),
    )
    return estimates.withColumn(
        "final_cost", F.coalesce("known_cost", "estimated_cost")
    )
