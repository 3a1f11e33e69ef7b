"""Estimate the price elasticity of daily orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.outliers import peer_group

# Below this sum of squared log-price deviations, prices are treated as constant.
MIN_PRICE_VARIATION = 1e-6


def price_elasticity(daily_series: DataFrame, items: DataFrame) -> DataFrame:
    """Fit the slope of log orders on log price per peer group, centering both on each item's mean.

    Days without orders have no price and are not in ``daily_series``, so the slope understates the response.
    """
    log_price = F.log("price")
    log_orders = F.log("orders")
    day_count = F.count("*")
    item_stats = (
        daily_series.filter(F.col("price") > 0)
        .groupBy("item_id")
        .agg(
            day_count.alias("days"),
            (F.covar_pop(log_price, log_orders) * day_count).alias("covariation"),
            (F.var_pop(log_price) * day_count).alias("variation"),
        )
    )
    slope = F.when(
        F.sum("variation") >= MIN_PRICE_VARIATION,
        F.try_divide(F.sum("covariation"), F.sum("variation")),
    )
    return (
        item_stats.join(items, "item_id")
        .groupBy(peer_group())
        .agg(
            F.count("*").alias("item_count"),
            F.sum("days").alias("day_count"),
            F.round(slope, 6).alias("elasticity"),
        )
    )
