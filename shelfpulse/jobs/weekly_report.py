"""Build the weekly outlier report from the raw sources and write its outputs."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.card_store import load_card_data, write_card_snapshot
from shelfpulse.jobs.stages import optional_stage, run_concurrently, stage
from shelfpulse.operators import report
from shelfpulse.operators.audit import build_run_audit
from shelfpulse.operators.cards import attach_cards
from shelfpulse.operators.joins import prefilter_by_keys
from shelfpulse.operators.managers import MANAGER_SCHEMA, attach_manager, manager_lookup
from shelfpulse.operators.metrics import catalog_metrics
from shelfpulse.operators.ordering import order_by_key
from shelfpulse.operators.outliers import item_verdicts, peer_benchmarks
from shelfpulse.params import ReportParams
from shelfpulse.sources.frames import create_empty_df
from shelfpulse.sources.sinks import ReportFolder
from shelfpulse.sources.tables import Tables
from shelfpulse.workspace import materialize

log = logging.getLogger(__name__)

DETAIL = "detail"
TOTALS = "totals"
BENCHMARKS = "benchmarks"
AUDIT = "audit"


def _load_manager_lookup(tables: Tables) -> DataFrame:
    """Load the manager lookup eagerly, so an unreadable sheet fails this optional stage rather than the report."""
    with optional_stage("managers"):
        return materialize(manager_lookup(tables["dropped_files"]))
    return create_empty_df(tables.spark, MANAGER_SCHEMA)


def write_audit(audit: DataFrame, folder: ReportFolder) -> None:
    """Write the audit alongside its report. A failure here does not fail the report."""
    with optional_stage("audit"):
        folder.write(AUDIT, order_by_key(audit, "section", "key"))


def write_report(detail: DataFrame, audit: DataFrame, folder: ReportFolder) -> None:
    """Write a report's detail rows, totals, benchmarks and audit, and log its enrichment coverage."""
    run_concurrently(
        detail.sparkSession,
        lambda: folder.write(DETAIL, report.order_by_impressions(detail)),
        lambda: folder.write(
            TOTALS, order_by_key(report.report_totals(detail), "scope")
        ),
        lambda: folder.write(
            BENCHMARKS, order_by_key(peer_benchmarks(detail), "peer_group")
        ),
        lambda: write_audit(audit, folder),
    )
    # An Observation would avoid this extra action, but in Spark 4.1 it breaks the session for fitted MLlib models.
    if log.isEnabledFor(logging.INFO):
        coverage = report.enrichment_coverage(detail).first()
        log.info(
            "Report of %s written: %d rows, %d with a known manager, %d with a card date",
            folder.report_date,
            coverage.row_count,
            coverage.known_managers,
            coverage.dated_cards,
        )


def read_report(spark: SparkSession, folder: ReportFolder) -> DataFrame:
    """Read a saved report's detail rows, ordered by impressions descending."""
    return report.order_by_impressions(folder.read(spark, DETAIL, report.REPORT_SCHEMA))


def run_weekly_report(
    tables: Tables,
    params: ReportParams,
    output: str,
    use_cache: bool = False,
    file_format: str = "parquet",
    strict_pages: bool = False,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Build the report, overwrite the outputs for its report date in ``output``, and return the sorted detail rows.

    An existing report is not modified until the new one is fully computed. Failures raise ``StageError``, except in
    the optional stages: loading the manager sheet, writing the audit and saving card data.
    """
    spark = tables.spark
    folder = ReportFolder(output, params.period.report_date, file_format)

    classified_items, managers, cards = run_concurrently(
        spark,
        stage("metrics")(
            lambda: item_verdicts(catalog_metrics(tables, params), params)
        ),
        partial(_load_manager_lookup, tables),
        stage("cards")(lambda: load_card_data(tables, output, use_cache, strict_pages)),
    )
    with stage("enrich"):
        cards_df = (
            prefilter_by_keys(cards.rows, classified_items, "listing_id")
            if any(params.filters.values())
            else cards.rows
        )
        enriched_items = attach_cards(
            attach_manager(classified_items, managers), cards_df, params.photo_offset
        )
        detail = materialize(report.select_report_columns(enriched_items))

    with stage("write"):
        write_steps = [
            lambda: write_report(
                detail,
                build_run_audit(spark, params, generated_at or datetime.now()),
                folder,
            )
        ]
        if not cards.from_cache:
            write_steps.append(
                optional_stage("snapshot")(
                    lambda: write_card_snapshot(detail, cards_df, output)
                )
            )
        run_concurrently(spark, *write_steps)
    return report.order_by_impressions(detail)
