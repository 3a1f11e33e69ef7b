"""The base query of the report: traffic, closing stock and size coverage per catalog item."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.rates import coverage_pct
from shelfpulse.operators import assortment
from shelfpulse.operators.funnel import (
    COUNTERS,
    items_with_funnel,
    listing_traffic,
    filter_by_period,
    with_rate_pcts,
)
from shelfpulse.operators.joins import lookup_join, zero_fill
from shelfpulse.operators.listings import listing_links, primary_listing
from shelfpulse.operators.stock import (
    clean_stock,
    closing_stock,
    aggregate_stock_levels,
)
from shelfpulse.params import FACETS, ReportParams
from shelfpulse.sources.frames import create_local_df
from shelfpulse.sources.schemas import DATE, columns
from shelfpulse.sources.tables import Tables

METRIC_COLUMNS = (
    "item_id",
    "listing_id",
    *FACETS,
    *COUNTERS,
    "ctr_pct",
    "cr_pct",
    "stock_qty",
    "coverage_pct",
)

# Sources for ``group_owner``. Queries that do not output it skip the join with the owner matrix.
OWNER_MATRIX = "matrix"
BUYER = "buyer"
NO_OWNER = "none"


@dataclass(frozen=True)
class ActivityMode:
    """Options for a variant of the base query that selects items by activity instead of by listing."""

    positive_stock_only: bool = False
    include_funnel: bool = True
    owner: str = OWNER_MATRIX
    one_size_allowance: bool = True


ANY_ACTIVITY = ActivityMode()
IN_STOCK_OR_SEEN = ActivityMode(positive_stock_only=True, owner=BUYER)
STOCK_ONLY = ActivityMode(
    positive_stock_only=True,
    include_funnel=False,
    owner=BUYER,
    one_size_allowance=False,
)


def catalog_items(
    tables: Tables,
    params: ReportParams,
    owner_source: str = OWNER_MATRIX,
    one_size_allowance: bool = True,
) -> DataFrame:
    """Build the item dimension, applying the user's filters to individual catalog rows before they are merged."""
    catalog = assortment.goods(tables["assortment"], params.entity, params.item_class)
    if owner_source == BUYER:
        catalog = catalog.withColumn("group_owner", F.col("buyer"))
    elif owner_source == OWNER_MATRIX or params.filters.get("group_owner"):
        catalog = assortment.attach_group_owner(catalog, tables["group_owners"])
    else:
        catalog = catalog.withColumn("group_owner", F.lit(None).cast("string"))
    sizes = assortment.barcode_sizes(tables["barcodes"], params.entity)
    return assortment.item_dimension(
        assortment.filter_by_facets(catalog, params.filters), sizes, one_size_allowance
    )


def catalog_join(
    listed_items: DataFrame, stock: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Join items to their stock and the full traffic of their primary listing, even if that listing is shared."""
    return lookup_join(
        listed_items.join(stock, "item_id", "left"), traffic, "listing_id"
    )


def activity_join(
    items: DataFrame, links: DataFrame, stock: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Like :func:`catalog_join`, but include unlisted items. ``was_seen`` flags traffic on any of an item's listings."""
    primary_traffic = (
        lookup_join(links, traffic, "listing_id")
        .groupBy("item_id")
        .agg(
            F.min("listing_id").alias("listing_id"),
            *(F.min_by(counter, "listing_id").alias(counter) for counter in COUNTERS),
            (F.count("impressions") > 0).alias("was_seen"),
        )
    )
    return items.join(stock, "item_id", "left").join(primary_traffic, "item_id", "left")


def active_items(metrics: DataFrame) -> DataFrame:
    """Filter to items with any stock or traffic."""
    return metrics.filter(F.greatest("stock_qty", *COUNTERS) > 0)


def _with_percentages(
    joined: DataFrame, size_count_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    with_rates = with_rate_pcts(zero_fill(joined, [*COUNTERS, "stock_qty"]))
    return with_rates.withColumn(
        "coverage_pct", coverage_pct(size_count_col, "catalog_sizes")
    ).select(*group_by, *METRIC_COLUMNS)


def _size_count_column(params: ReportParams) -> str:
    return "stocked_sizes" if params.sizes_need_units else "listed_sizes"


def listed_metrics(
    listed_items: DataFrame, stock: DataFrame, traffic: DataFrame, params: ReportParams
) -> DataFrame:
    """Compute metrics for active listed items from stock levels per item and traffic per listing."""
    return active_items(
        _with_percentages(
            catalog_join(listed_items, stock, traffic), _size_count_column(params)
        )
    )


def catalog_metrics(
    tables: Tables, params: ReportParams, owner_source: str = OWNER_MATRIX
) -> DataFrame:
    """Return one row of metrics per listed catalog item with stock or traffic in the period.

    Each source is pre-aggregated to one row per join key, so best sellers do not skew the joins.
    """
    primary_listings = primary_listing(tables["listings"], params.marketplace)
    return listed_metrics(
        catalog_items(tables, params, owner_source).join(primary_listings, "item_id"),
        closing_stock(
            clean_stock(tables["stock_daily"], params.marketplace), params.period.end
        ),
        listing_traffic(filter_by_period(tables["funnel_daily"], params.period)),
        params,
    )


def activity_universe(
    tables: Tables, params: ReportParams, mode: ActivityMode
) -> DataFrame:
    """Return the ids of items with a stock row in the period or, if ``mode.include_funnel`` is set, a funnel row."""
    stock = filter_by_period(
        clean_stock(tables["stock_daily"], params.marketplace), params.period
    )
    if mode.positive_stock_only:
        stock = stock.filter(F.col("qty") > 0)
    item_ids = stock.select("item_id")
    if mode.include_funnel:
        links = listing_links(tables["listings"], params.marketplace)
        item_ids = item_ids.unionByName(
            items_with_funnel(links, tables["funnel_daily"], params.period)
        )
    return item_ids.distinct()


def activity_metrics(
    tables: Tables, params: ReportParams, mode: ActivityMode
) -> DataFrame:
    """Compute the :func:`catalog_metrics` columns for every item with activity. Coverage counts only in-stock sizes."""
    stock = filter_by_period(
        clean_stock(tables["stock_daily"], params.marketplace), params.period
    ).withColumns(
        {
            "was_stocked": (
                F.col("qty") > 0 if mode.positive_stock_only else F.lit(True)
            ),
            "qty": F.when(F.col("dt") == params.period.end, F.col("qty")),
        }
    )
    joined = activity_join(
        catalog_items(tables, params, mode.owner, mode.one_size_allowance),
        listing_links(tables["listings"], params.marketplace),
        aggregate_stock_levels(stock, flags=["was_stocked"]),
        listing_traffic(filter_by_period(tables["funnel_daily"], params.period)),
    ).filter("was_stocked OR was_seen" if mode.include_funnel else "was_stocked")
    return _with_percentages(
        joined, "stocked_sizes" if mode.one_size_allowance else "stocked_labels"
    )


def _by_report_date(
    facts: DataFrame, calendar: Sequence[tuple[date, date]]
) -> DataFrame:
    """Join facts to their report dates. The calendar is bounded by the requested dates, so it is safe to broadcast."""
    days = [day for day, _ in calendar]
    calendar_df = create_local_df(
        facts.sparkSession, calendar, columns(dt=DATE, report_date=DATE)
    )
    return facts.filter(F.col("dt").isin(sorted(set(days)))).join(
        F.broadcast(calendar_df), "dt"
    )


def weekly_metrics(
    tables: Tables, params: ReportParams, run_dates: Sequence[date]
) -> DataFrame:
    """Compute :func:`catalog_metrics` for several runs, by ``report_date``, in a single pass over each source."""
    periods = [params.period_of(run_date) for run_date in sorted(set(run_dates))]
    closing_days = [(period.end, period.report_date) for period in periods]
    all_days = [
        (period.start + timedelta(n), period.report_date)
        for period in periods
        for n in range(period.days)
    ]
    group_by = ["report_date"]

    primary_listings = primary_listing(tables["listings"], params.marketplace)
    stock = aggregate_stock_levels(
        _by_report_date(
            clean_stock(tables["stock_daily"], params.marketplace), closing_days
        ),
        group_by,
    )
    traffic = listing_traffic(
        _by_report_date(tables["funnel_daily"], all_days), group_by
    )
    item_traffic = lookup_join(primary_listings, traffic, "listing_id", "inner").drop(
        "listing_id"
    )
    activity = item_traffic.join(stock, [*group_by, "item_id"], "full")
    joined = (
        catalog_items(tables, params, NO_OWNER)
        .join(primary_listings, "item_id")
        .join(activity, "item_id")
    )
    return active_items(_with_percentages(joined, _size_count_column(params), group_by))
