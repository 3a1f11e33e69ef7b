"""Forecast next week's orders per listing."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.rates import safe_ratio
from shelfpulse.functions.sums import coalesce_zero, total
from shelfpulse.models.backtest import (
    Settings,
    select_best_settings,
    listing_week_window,
    listing_weeks,
    next_week_value,
    with_settings,
)
from shelfpulse.workspace import materialize

PREDICTORS = ("last_orders", "recent_orders", "by_last_clicks", "by_recent_clicks")
# Weekly decay factor for the exponentially weighted moving average (EWMA).
DECAY = 0.6
# Without a lower bound, the weight of a decades-old week would underflow to 0 and make its EWMA undefined.
MIN_WEIGHT = 1e-300
GROWTH_FACTORS = (1.0, 0.9, 0.95, 1.05, 1.1)
BLEND_STEPS = 3


def _predictors() -> dict[str, Column]:
    """Build four order predictors. Two use clicks times the cumulative conversion rate, as clicks are less noisy."""
    cumulative_window = listing_week_window().rowsBetween(Window.unboundedPreceding, 0)
    clicks = F.greatest("clicks", F.lit(0))
    clamped_orders = F.least(F.greatest("orders", F.lit(0)), clicks)
    conversion_rate = safe_ratio(
        F.sum(clamped_orders).over(cumulative_window),
        F.sum(clicks).over(cumulative_window),
    )
    weight = F.greatest(F.pow(DECAY, -F.col("week")), F.lit(MIN_WEIGHT))

    def ewma(value: Column) -> Column:
        return F.sum(value * weight).over(cumulative_window) / F.sum(weight).over(
            cumulative_window
        )

    predictions = (
        F.col("orders"),
        ewma(clamped_orders),
        clicks * conversion_rate,
        ewma(clicks) * conversion_rate,
    )
    return dict(zip(PREDICTORS, predictions, strict=True))


def _blend_candidates() -> list[Settings]:
    """Build the grid of predictor weights, scaled by each growth factor. The first is the naive last-week forecast."""
    splits = [
        parts
        for parts in product(range(BLEND_STEPS, -1, -1), repeat=len(PREDICTORS))
        if sum(parts) == BLEND_STEPS
    ]
    return [
        {
            f"{name}_weight": growth * part / BLEND_STEPS
            for name, part in zip(PREDICTORS, parts, strict=True)
        }
        for parts in splits
        for growth in GROWTH_FACTORS
    ]


def orders_forecast(funnel: DataFrame, last_day: date) -> DataFrame:
    """Return ``last_orders`` and next week's ``forecast`` for listings with data in the week of ``last_day``.

    The forecast uses the predictor blend with the lowest absolute error over all earlier weeks.
    """
    weeks = listing_weeks(funnel, last_day).withColumns(
        {**_predictors(), "next_orders": next_week_value("orders")}
    )
    weeks = materialize(weeks.select("listing_id", "week", "next_orders", *PREDICTORS))
    forecast = F.greatest(
        sum(F.col(name) * F.col(f"{name}_weight") for name in PREDICTORS), F.lit(0.0)
    )
    best_blend = select_best_settings(
        weeks.filter(F.col("week") < 0),
        _blend_candidates(),
        F.abs(forecast - F.col("next_orders")),
    )
    current_week = with_settings(weeks.filter(F.col("week") == 0), best_blend)
    return current_week.select("listing_id", "last_orders", forecast.alias("forecast"))


def with_actual_orders(forecasts: DataFrame, traffic: DataFrame) -> DataFrame:
    """Join each forecast to its actual orders from ``traffic``, the listing totals for the forecast week."""
    joined = forecasts.join(traffic, "listing_id", "left")
    return joined.select(
        "listing_id",
        "last_orders",
        coalesce_zero("orders").alias("actual_orders"),
        "forecast",
    )


def forecast_errors(outcomes: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the naive last-week baseline."""
    return outcomes.agg(
        F.count("*").alias("listing_count"),
        total(F.abs(F.col("forecast") - F.col("actual_orders"))).alias(
            "forecast_error"
        ),
        total(F.abs(F.col("last_orders") - F.col("actual_orders"))).alias(
            "repeat_error"
        ),
    )
