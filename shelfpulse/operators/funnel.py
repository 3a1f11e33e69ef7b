"""Daily sales funnel metrics. Rows are additive, so every operator aggregates before joining or windowing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.dates import week_start
from shelfpulse.functions.money import round_money
from shelfpulse.functions.rates import item_rates, rate_pct, safe_divide
from shelfpulse.functions.sums import coalesce_zero, total, totals
from shelfpulse.operators.joins import lookup_join, drop_null_keys
from shelfpulse.params import Period

COUNTERS = ("impressions", "clicks", "orders")


def filter_by_period(facts: DataFrame, period: Period) -> DataFrame:
    """Filter to rows dated within the period. Comparing ``dt`` directly enables partition pruning."""
    return facts.filter(F.col("dt").between(period.start, period.end))


def listing_traffic(funnel: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum impressions, clicks and orders by listing and ``group_cols``, dropping rows with a null key."""
    return (
        drop_null_keys(funnel, "listing_id", *group_cols)
        .groupBy("listing_id", *group_cols)
        .agg(*totals(*COUNTERS))
    )


def with_rate_pcts(traffic: DataFrame) -> DataFrame:
    return traffic.withColumns(
        {
            "ctr_pct": rate_pct("clicks", "impressions"),
            "cr_pct": rate_pct("orders", "clicks"),
        }
    )


def funnel_totals(funnel: DataFrame, period: Period) -> DataFrame:
    """Sum each funnel stage per listing over the period and add rounded rates."""
    by_listing = drop_null_keys(filter_by_period(funnel, period), "listing_id").groupBy(
        "listing_id"
    )
    stage_totals = totals("impressions", "clicks", "carts", "orders", "buyouts")
    return with_rate_pcts(
        by_listing.agg(
            *stage_totals, round_money(total("order_amount")).alias("order_amount")
        )
    )


def items_with_funnel(links: DataFrame, funnel: DataFrame, period: Period) -> DataFrame:
    """Return the items that have funnel data in the period for any of their listings."""
    active_listings = filter_by_period(funnel, period).select("listing_id").distinct()
    return (
        lookup_join(links, active_listings, "listing_id", "left_semi")
        .select("item_id")
        .distinct()
    )


def weekly_funnel(funnel: DataFrame) -> DataFrame:
    """Compute totals and rates per listing and week. Also supports streaming DataFrames.

    ``late_rows`` counts the rows that arrived after the Monday on which that week's report was built.
    """
    is_late = F.col("loaded_at").cast("date") > F.date_add(week_start("dt"), 7)
    return (
        drop_null_keys(funnel, "listing_id", "dt")
        .groupBy("listing_id", week_start("dt").alias("week_start"))
        .agg(*totals(*COUNTERS), F.count_if(is_late).alias("late_rows"))
        .withColumns(item_rates())
    )


def daily_orders_price(funnel: DataFrame, links: DataFrame, since: date) -> DataFrame:
    """Compute orders and the average price paid per item and day, across all of the item's listings."""
    sums = [
        F.sum("orders").alias("orders"),
        F.sum("order_amount").alias("order_amount"),
    ]
    by_listing = (
        funnel.filter((F.col("dt") >= since) & (F.col("orders") > 0))
        .groupBy("listing_id", "dt")
        .agg(*sums)
    )
    by_item = (
        lookup_join(by_listing, links, "listing_id", "inner")
        .groupBy("dt", "item_id")
        .agg(*sums)
    )
    return by_item.select(
        "dt",
        "item_id",
        "orders",
        safe_divide(F.col("order_amount").cast("double"), "orders").alias("price"),
    )


def rolling_listing_rates(
    funnel: DataFrame, window_days: int, min_impressions: int, factor: float
) -> DataFrame:
    """Compute rolling rates per listing and day, and flag sharp drops in click-through rate.

    The window runs over daily totals, so even a high-volume listing has only one row per day in its partition.
    """
    listing_window = Window.partitionBy("listing_id").orderBy("day_no")

    def rolling_sum(counter: str, offset_days: int) -> Column:
        """Subtract two cumulative sums; a sliding frame would re-aggregate the whole window for each day."""
        sum_to_end, sum_before_start = (
            coalesce_zero(
                F.sum(counter).over(
                    listing_window.rangeBetween(Window.unboundedPreceding, -lag_days)
                )
            )
            for lag_days in (offset_days, offset_days + window_days)
        )
        return sum_to_end - sum_before_start

    rolling_totals = (
        listing_traffic(funnel, ["dt"])
        .withColumn("day_no", F.unix_date("dt"))
        .select(
            "listing_id",
            "dt",
            *(rolling_sum(counter, 0).alias(counter) for counter in COUNTERS),
            rolling_sum("impressions", window_days).alias("impressions_before"),
            rolling_sum("clicks", window_days).alias("clicks_before"),
        )
    )
    has_min_impressions = (F.col("impressions") >= min_impressions) & (
        F.col("impressions_before") >= min_impressions
    )
    has_ctr_drop = has_min_impressions & (F.col("ctr") < F.col("previous_ctr") * factor)
    return (
        rolling_totals.withColumns(
            {
                **item_rates(),
                "previous_ctr": safe_divide("clicks_before", "impressions_before"),
            }
        )
        .withColumn("ctr_drop", F.coalesce(has_ctr_drop, F.lit(False)))
        .drop("impressions_before", "clicks_before")
    )


def funnel_arrival_lag(funnel: DataFrame) -> DataFrame:
    """Compute the cumulative share of impressions by arrival lag, in days from event date to load date."""
    by_lag = (
        drop_null_keys(funnel, "dt")
        .groupBy(F.datediff(F.col("loaded_at").cast("date"), "dt").alias("lag_days"))
        .agg(F.count("*").alias("row_count"), *totals("impressions"))
    )
    # An unpartitioned window is safe here: there is only one row per day of lag, regardless of input size.
    lag_window = Window.orderBy("lag_days")
    running_total = F.sum("impressions").over(lag_window)
    grand_total = F.sum("impressions").over(
        lag_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return by_lag.withColumn("arrived_share", safe_divide(running_total, grand_total))
