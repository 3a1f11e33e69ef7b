"""Default parameters and shared helpers for the predefined queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators.cards import attach_cards, latest_cards, scan_cards
from shelfpulse.operators.funnel import listing_traffic, filter_by_period
from shelfpulse.operators.metrics import NO_OWNER, catalog_metrics
from shelfpulse.operators.outliers import (
    VERDICT_INPUTS,
    with_eligibility,
    is_eligible,
    item_verdicts,
)
from shelfpulse.params import ReportParams
from shelfpulse.sources.tables import Tables

# Default dates are fixed so that report periods never depend on the system clock.
RUN_TIME = datetime(2026, 4, 13, 9)
PARAMS = ReportParams(run_date=RUN_TIME.date())
FIRST_RUN_DATE = date(2026, 2, 9)
PRICES_SINCE = date(2026, 2, 15)

TableInput = str | Tables


def open_tables(spark: SparkSession, data: TableInput) -> Tables:
    """Open the tables in a directory, or return an existing ``Tables`` instance unchanged."""
    return data if isinstance(data, Tables) else Tables(spark, data)


def get_base_metrics(
    tables: Tables, params: ReportParams, *attributes: str
) -> DataFrame:
    """Select the verdict input columns and the given attributes from the catalog metrics."""
    return catalog_metrics(tables, params, NO_OWNER).select(
        *VERDICT_INPUTS, *attributes
    )


def get_item_verdicts(
    tables: Tables, params: ReportParams, *attributes: str, in_groups: bool = True
) -> DataFrame:
    return item_verdicts(
        get_base_metrics(tables, params, *attributes), params, in_groups=in_groups
    )


def get_eligible_items(
    tables: Tables, params: ReportParams, *attributes: str
) -> DataFrame:
    return with_eligibility(
        get_base_metrics(tables, params, *attributes), params
    ).filter(is_eligible())


def with_latest_cards(
    items: DataFrame, tables: Tables, params: ReportParams
) -> DataFrame:
    return attach_cards(
        items, latest_cards(scan_cards(tables["card_pages"])), params.photo_offset
    )


def get_period_traffic(tables: Tables, params: ReportParams) -> DataFrame:
    return listing_traffic(filter_by_period(tables["funnel_daily"], params.period))
