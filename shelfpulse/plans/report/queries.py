"""The weekly report, its base queries, and derived summaries and trends."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.backfill import backfill_reports
from shelfpulse.jobs.exports import export_metrics, write_worklists
from shelfpulse.jobs.weekly_report import run_weekly_report, write_audit
from shelfpulse.operators import (
    assortment,
    audit,
    history,
    metrics,
    outliers,
    report,
    sweep,
)
from shelfpulse.operators.managers import attach_manager, manager_lookup
from shelfpulse.params import ReportParams, get_weekly_dates
from shelfpulse.plans.common import (
    FIRST_RUN_DATE,
    PARAMS,
    RUN_TIME,
    TableInput,
    get_base_metrics,
    get_item_verdicts,
    open_tables,
    with_latest_cards,
)
from shelfpulse.sources.sinks import ReportFolder
from shelfpulse.workspace import materialize, new_run_folder

CURRENT_COLLECTIONS = replace(PARAMS, filters={"collection": ("SS26", "Core")})
FASHION_FORTNIGHT = replace(
    PARAMS,
    offset_days=3,
    period_days=14,
    min_stock=5,
    min_coverage_pct=30,
    min_impressions=2000,
    filters={
        "business_group": ("Apparel", "Kidswear", "Footwear"),
        **CURRENT_COLLECTIONS.filters,
    },
)


def _folder(
    spark: SparkSession, params: ReportParams, output: str | None
) -> ReportFolder:
    return ReportFolder(
        output or new_run_folder(spark, "report"), params.period.report_date
    )


def outlier_report(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Write the weekly report of well-stocked items with low click-through or conversion rates relative to peers."""
    return run_weekly_report(
        open_tables(spark, data), params, output or new_run_folder(spark, "report")
    )


def outlier_report_cached(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Rerun the weekly report with cached card data, unless the cache is missing or corrupt."""
    output = output or new_run_folder(spark, "report")
    return run_weekly_report(open_tables(spark, data), params, output, use_cache=True)


def outlier_report_filtered(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = FASHION_FORTNIGHT,
    output: str | None = None,
) -> DataFrame:
    """Write the report with a user's assortment filters; defaults to current fashion collections over two weeks."""
    return outlier_report(spark, data, params, output)


def weekly_report_backfill(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    first_run: date = FIRST_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Backfill weekly reports into a history table, resuming where a previous run stopped."""
    return backfill_reports(
        open_tables(spark, data),
        params,
        first_run,
        output or new_run_folder(spark, "history"),
    )


def run_audit(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = CURRENT_COLLECTIONS,
    generated_at: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Write an audit record of the period, thresholds and filters for a run with all available brands selected."""
    brands = assortment.facet_values(
        assortment.goods(open_tables(spark, data)["assortment"]), ["brand"]
    )
    audit_record = materialize(
        audit.build_run_audit(spark, params, generated_at, picked=brands)
    )
    write_audit(audit_record, _folder(spark, params, output))
    return audit_record


def catalog_metrics(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Write the base metrics: traffic, closing stock and size coverage for each listed, active item."""
    item_metrics = metrics.catalog_metrics(open_tables(spark, data), params)
    return export_metrics(
        item_metrics, _folder(spark, params, output), "catalog_metrics"
    )


def activity_metrics(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Compute base metrics for catalog items with a stock or funnel row in the period, including unlisted items."""
    return metrics.activity_metrics(
        open_tables(spark, data), params, metrics.ANY_ACTIVITY
    )


def activity_in_stock_metrics(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Compute base metrics for items that were in stock during the period or had traffic while out of stock."""
    return metrics.activity_metrics(
        open_tables(spark, data), params, metrics.IN_STOCK_OR_SEEN
    )


def stock_only_metrics(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Write base metrics for items in stock during the period, with no special handling of one-size items."""
    item_metrics = metrics.activity_metrics(
        open_tables(spark, data), params, metrics.STOCK_ONLY
    )
    return export_metrics(
        item_metrics, _folder(spark, params, output), "stock_only_metrics"
    )


def activity_universe(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Return all item codes with a stock or funnel row in the period, including those missing from the catalog."""
    return metrics.activity_universe(
        open_tables(spark, data), params, metrics.ANY_ACTIVITY
    )


def item_verdicts(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Return each item's rates, bands and verdicts relative to all eligible items and to its product group."""
    items = get_item_verdicts(open_tables(spark, data), params)
    return items.select("item_id", "product_group", *outliers.RATES, *outliers.LABELS)


def status_counts(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Count the items that pass and fail the stock and traffic thresholds."""
    return report.status_counts(
        outliers.with_eligibility(
            get_base_metrics(open_tables(spark, data), params), params
        ),
        "eligible",
    )


def report_totals(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Compute report totals, overall and per verdict."""
    return report.report_totals(
        get_item_verdicts(open_tables(spark, data), params, in_groups=False)
    )


def peer_benchmarks(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Compute pooled benchmark rates, overall and per product group."""
    return outliers.peer_benchmarks(
        outliers.with_eligibility(
            get_base_metrics(open_tables(spark, data), params), params
        )
    )


def enrichment_coverage(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Count the report rows enriched with a manager and a card creation date."""
    tables = open_tables(spark, data)
    items = attach_manager(
        get_base_metrics(tables, params), manager_lookup(tables["dropped_files"])
    )
    return report.enrichment_coverage(with_latest_cards(items, tables, params))


def top_items(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` items by impressions in the period, with their photo counts."""
    tables = open_tables(spark, data)
    ranked_items = report.top_items(
        get_base_metrics(tables, params).select("item_id", "listing_id", "impressions"),
        k,
    )
    return (
        with_latest_cards(ranked_items, tables, params)
        .drop("card_created")
        .orderBy("rank_no")
        .limit(k)
    )


def hierarchy_rollup(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Roll up the report by product group, department and business group, with a grand total."""
    items = get_item_verdicts(
        open_tables(spark, data),
        params,
        "business_group",
        "department",
        in_groups=False,
    )
    return report.hierarchy_rollup(items)


def rates_by_photos_and_age(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Compute rates and review counts by photo count and card age."""
    tables = open_tables(spark, data)
    items = with_latest_cards(
        get_item_verdicts(tables, params, in_groups=False), tables, params
    )
    return report.rates_by_photos_and_age(items, params.run_date)


def manager_worklist(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Write each manager's flagged items ranked by traffic, with the underperforming rate and typical peer orders."""
    tables = open_tables(spark, data)
    flagged_items = attach_manager(
        report.flagged_items(get_item_verdicts(tables, params)),
        manager_lookup(tables["dropped_files"]),
    )
    worklist = materialize(
        report.manager_worklist(with_latest_cards(flagged_items, tables, params))
    )
    write_worklists(worklist, _folder(spark, params, output))
    return worklist


def threshold_sweep(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Measure the sensitivity of benchmarks and flagged item counts to the thresholds."""
    return sweep.sweep_thresholds(get_base_metrics(open_tables(spark, data), params))


def verdict_transitions(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    first_run: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Count item verdict transitions between consecutive weekly reports."""
    run_dates = get_weekly_dates(first_run, params.run_date)
    first_date, last_date = (
        params.period_of(run_date).report_date
        for run_date in (run_dates[0], run_dates[-1])
    )
    reports = history.report_history(
        open_tables(spark, data), params, run_dates, in_groups=False
    )
    return history.verdict_transitions(reports, first_date, last_date)


def chronic_outliers(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    first_run: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Find items flagged for review in three or more consecutive weeks."""
    run_dates = get_weekly_dates(first_run, params.run_date)
    reports = history.report_history(
        open_tables(spark, data), params, run_dates, in_groups=False
    )
    return history.chronic_outliers(
        reports, params.period_of(run_dates[-1]).report_date
    )
