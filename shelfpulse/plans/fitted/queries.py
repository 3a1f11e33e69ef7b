"""Queries that fit statistical and machine learning models.

Predictive models are trained only on data before the report period, which is held out for evaluation.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.models import (
    attribution,
    brand_fit,
    conversion,
    elasticity,
    forecast,
    segments,
    trimming,
)
from shelfpulse.models import review_risk as risk_model
from shelfpulse.models.cost_imputation import impute_costs, selling_prices
from shelfpulse.operators.costs import item_cost, retain_cost_history
from shelfpulse.operators.funnel import (
    daily_orders_price,
    listing_traffic,
    filter_by_period,
)
from shelfpulse.operators.history import report_history
from shelfpulse.operators.listings import listing_links
from shelfpulse.operators.metrics import NO_OWNER, catalog_items
from shelfpulse.operators.sales import clean_ledger
from shelfpulse.operators.stock import clean_stock, closing_stock
from shelfpulse.params import WEEK, Period, ReportParams, get_weekly_dates
from shelfpulse.plans.common import (
    FIRST_RUN_DATE,
    PARAMS,
    PRICES_SINCE,
    TableInput,
    get_eligible_items,
    get_item_verdicts,
    open_tables,
    with_latest_cards,
)
from shelfpulse.workspace import materialize

log = logging.getLogger(__name__)


def _last_known_day(params: ReportParams) -> date:
    return params.period.start - timedelta(days=1)


def trimmed_benchmarks(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Compute group benchmarks with outliers trimmed, to detect underperformers masked by more extreme ones."""
    return trimming.trimmed_benchmarks(
        get_eligible_items(open_tables(spark, data), params), params.outlier_factor
    )


def ctr_group_brand_fit(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Fit expected clicks jointly on product group and brand, to separate brand effects from card performance."""
    return brand_fit.ctr_group_brand_fit(
        get_eligible_items(open_tables(spark, data), params, "brand")
    )


def peer_segments(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Cluster eligible items by traffic, rates and stock."""
    return segments.peer_segments(get_eligible_items(open_tables(spark, data), params))


def price_elasticity(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    since: date = PRICES_SINCE,
) -> DataFrame:
    """Estimate the price elasticity of daily orders per product group."""
    tables = open_tables(spark, data)
    daily_orders = daily_orders_price(
        tables["funnel_daily"],
        listing_links(tables["listings"], params.marketplace),
        since,
    )
    return elasticity.price_elasticity(
        daily_orders, catalog_items(tables, params, NO_OWNER)
    )


def smoothed_conversion(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Smooth conversion rates with a fitted prior to avoid flagging listings because of sampling noise."""
    return conversion.smoothed_conversion(
        open_tables(spark, data)["funnel_daily"], _last_known_day(params)
    )


def orders_forecast(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Forecast one week of orders per listing, alongside the previous-week baseline and actual orders."""
    funnel = open_tables(spark, data)["funnel_daily"]
    cutoff_date = _last_known_day(params)
    actuals = listing_traffic(
        filter_by_period(funnel, Period(params.period.start, cutoff_date + WEEK))
    )
    predictions = materialize(
        forecast.with_actual_orders(
            forecast.orders_forecast(funnel, cutoff_date), actuals
        )
    )
    log.info(
        "Held-out week, %d listings: absolute error %.0f, against %.0f for repeating the last week",
        *forecast.forecast_errors(predictions).first(),
    )
    return predictions


def review_risk(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    first_run: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Predict, one week ahead, the probability that each eligible item is flagged in the latest report."""
    run_dates = get_weekly_dates(first_run, params.run_date)
    history = report_history(
        open_tables(spark, data), params, run_dates, in_groups=False
    )
    risk_scores = materialize(
        risk_model.review_risk(
            history, params.period_of(run_dates[-1]).report_date - WEEK, params
        )
    )
    log.info("Held-out week: %s", risk_model.evaluate_risk_model(risk_scores))
    return risk_scores


def cost_imputation(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Return a unit cost for each sold item, imputing missing costs from its price and similar items."""
    tables = open_tables(spark, data)
    costs = item_cost(
        retain_cost_history(
            tables["unit_costs"].filter(F.col("partner") == params.marketplace)
        )
    )
    return impute_costs(
        catalog_items(tables, params, NO_OWNER),
        selling_prices(clean_ledger(tables["sale_ledger"])),
        costs,
    )


def outlier_cause_attribution(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Attribute each flagged item's order shortfall to photo count, price, missing sizes, card age and brand."""
    tables = open_tables(spark, data)
    period_end = params.period.end
    features = attribution.item_features(
        with_latest_cards(get_item_verdicts(tables, params, "brand"), tables, params),
        attribution.listing_prices(tables["funnel_daily"], period_end),
        closing_stock(
            clean_stock(tables["stock_daily"], params.marketplace), period_end
        ),
        params.run_date,
    )
    return attribution.attribute_shortfall(features)
