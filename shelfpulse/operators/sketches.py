"""Approximate quantiles, distinct counts and heavy hitters using mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.funnel import filter_by_period
from shelfpulse.operators.joins import drop_null_keys
from shelfpulse.operators.outliers import RATES
from shelfpulse.operators.sales import is_sale
from shelfpulse.params import Period
from shelfpulse.workspace import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Bounds the quantile rank error at 0.1% of the row count.
QUANTILE_ACCURACY = 1000
# 2**14 registers give a standard error of 0.8 percent in at most 16 KB.
HLL_LG_CONFIG_K = 14
# Maximum number of frequent-item sketches the ledger is split across.
SUMMARY_COUNT = 1024


def estimate_rate_quartiles(weekly_rates: DataFrame, min_impressions: int) -> DataFrame:
    """Estimate weekly rate quartiles, without interpolation, for listings with at least ``min_impressions``."""
    estimates = [
        F.percentile_approx(rate, list(QUARTILES.values()), QUANTILE_ACCURACY).alias(
            rate
        )
        for rate in RATES
    ]
    return (
        weekly_rates.filter(F.col("impressions") >= min_impressions)
        .groupBy("week_start")
        .agg(F.count("*").alias("listing_count"), *estimates)
        .unpivot(["week_start", "listing_count"], list(RATES), "metric", "quartiles")
        .select(
            "week_start",
            "metric",
            "listing_count",
            *(
                F.col("quartiles")[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
        )
    )


def stock_sketches(stock: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of in-stock items and variants, per marketplace and day."""
    variant_hash = F.xxhash64("item_id", F.coalesce("size", F.lit("")))
    return (
        stock.filter(F.col("qty") > 0)
        .select(
            "marketplace",
            "dt",
            F.xxhash64("item_id").alias("item"),
            variant_hash.alias("variant"),
        )
        .groupBy("marketplace", "dt")
        .agg(
            *(
                F.hll_sketch_agg(name, HLL_LG_CONFIG_K).alias(f"{name}_sketch")
                for name in ("item", "variant")
            )
        )
    )


def _distinct_count_estimates() -> list[Column]:
    return [
        F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(
            f"{name}_estimate"
        )
        for name in ("item", "variant")
    ]


def estimate_stocked_in_period(sketches: DataFrame, period: Period) -> DataFrame:
    """Merge :func:`stock_sketches` over ``period`` to estimate distinct in-stock items and variants per marketplace."""
    return (
        filter_by_period(sketches, period)
        .groupBy("marketplace")
        .agg(*_distinct_count_estimates())
    )


def estimate_trailing_stocked(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct in-stock items and variants over a trailing window ending on each day that has a sketch."""
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    return (
        exploded.groupBy("marketplace", F.date_add("dt", F.col("age")).alias("dt"))
        .agg(F.min("age").alias("least_age"), *_distinct_count_estimates())
        .filter(F.col("least_age") == 0)
        .drop("least_age")
    )


def find_best_sellers(ledger: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every item with at least ``share`` of all sales, and no item with less than half that share.

    Each ledger bucket builds a fixed-size Misra-Gries sketch. A sketch that tracks ``20 / share`` items has
    a count error below ``0.14 * share`` of its rows, and an item outside its top ``10 / share`` accounts for
    less than ``0.27 * share`` of them. These bounds are additive across buckets, so a threshold of
    ``0.7 * share`` guarantees both conditions.
    """
    top_k = math.ceil(10 / share)
    max_items_tracked = math.ceil(20 / share)
    summaries = materialize(
        drop_null_keys(ledger.filter(is_sale()), "item_id")
        .select("item_id", (F.spark_partition_id() % SUMMARY_COUNT).alias("part"))
        .groupBy("part")
        .agg(
            F.count("*").alias("sales"),
            F.expr(f"approx_top_k(item_id, {top_k}, {max_items_tracked})").alias("top"),
        )
    )
    return (
        summaries.select(F.inline("top").alias("item_id", "sales"))
        .groupBy("item_id")
        .agg(F.sum("sales").alias("sale_estimate"))
        .withColumn("total_sales", summaries.agg(F.sum("sales")).scalar())
        .filter(F.col("sale_estimate") >= F.col("total_sales") * (0.7 * share))
    )
