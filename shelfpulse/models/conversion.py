"""Smoothed conversion rates, shrunk toward the overall rate for listings with few clicks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.rates import safe_divide
from shelfpulse.models.backtest import (
    select_best_settings,
    listing_weeks,
    next_week_value,
    with_settings,
)
from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.workspace import materialize

# Candidate prior weights, in clicks. The first is the default when there is no history to backtest on.
PRIOR_WEIGHTS = (100, 1, 2, 5, 10, 20, 50, 200, 500, 1000, 2000)
# With fewer clicks, the following week's rate is too noisy to evaluate a prediction against.
MIN_CHECK_CLICKS = 20


def smoothed_conversion(funnel: DataFrame, last_day: date) -> DataFrame:
    """Compute the smoothed conversion rate of each listing with clicks in the week that ends on ``last_day``.

    The prior weight is chosen to minimize next-week prediction error over all earlier pairs of weeks.
    """
    next_week_cols = {
        "next_clicks": next_week_value("clicks"),
        "next_orders": next_week_value("orders"),
    }
    weekly_traffic = (
        listing_weeks(funnel, last_day).drop("impressions").withColumns(next_week_cols)
    )
    weekly_traffic = materialize(weekly_traffic.filter(F.col("clicks") > 0))
    priors = materialize(
        weekly_traffic.groupBy("week").agg(
            safe_divide(F.sum("orders"), F.sum("clicks")).alias("prior_cr")
        )
    )
    weekly_traffic = lookup_join(
        weekly_traffic, broadcast_if_small(priors), "week", "inner"
    )

    weight = F.col("prior_weight")
    smoothed = (F.col("orders") + weight * F.col("prior_cr")) / (
        F.col("clicks") + weight
    )
    error = smoothed - safe_divide("next_orders", "next_clicks")
    best_settings = select_best_settings(
        weekly_traffic.filter(F.col("next_clicks") >= MIN_CHECK_CLICKS),
        [{"prior_weight": candidate} for candidate in PRIOR_WEIGHTS],
        F.col("next_clicks") * error * error,
    )
    return with_settings(
        weekly_traffic.filter(F.col("week") == 0), best_settings
    ).select(
        "listing_id",
        "clicks",
        "orders",
        "prior_cr",
        "prior_weight",
        smoothed.alias("smoothed_cr"),
    )
