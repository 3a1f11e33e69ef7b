"""Queries for product cards and their photos."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs import card_store
from shelfpulse.jobs.exports import run_photo_audit
from shelfpulse.operators import card_history, cards
from shelfpulse.operators import photo_audit as photos
from shelfpulse.params import ReportParams
from shelfpulse.plans.common import PARAMS, TableInput, get_base_metrics, open_tables
from shelfpulse.sources.sheets import get_dropped_id_lists
from shelfpulse.workspace import new_run_folder

log = logging.getLogger(__name__)


def card_records(spark: SparkSession, data: TableInput) -> DataFrame:
    """Parse the raw pages into one typed row per product card, with its photo count and creation date."""
    return cards.scan_cards(open_tables(spark, data)["card_pages"]).select(
        *cards.RECORD_COLUMNS
    )


def card_page_validation(
    spark: SparkSession,
    data: TableInput,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Validate the raw pages, classify failures as retryable or fatal, and quarantine invalid pages."""
    output = output or new_run_folder(spark, "cards")
    return card_store.validate_card_pages(
        open_tables(spark, data)["card_pages"], output, strict
    )


def card_snapshot_refresh(
    spark: SparkSession,
    data: TableInput,
    params: ReportParams = PARAMS,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the saved snapshot of photo counts and creation times for the report's listings."""
    tables = open_tables(spark, data)
    output = output or new_run_folder(spark, "cards")
    latest_cards = card_store.load_latest_cards(tables["card_pages"], output, strict)
    card_store.write_card_snapshot(
        get_base_metrics(tables, params), latest_cards, output
    )
    return card_store.read_card_snapshot(spark, output)


def card_cache_load(spark: SparkSession, data: TableInput) -> DataFrame:
    """Load the card cache sheets into one keyed table; warn and return no rows if they are missing or corrupt."""
    cache = cards.load_card_cache(open_tables(spark, data)["dropped_files"])
    if cache.state is not cards.CacheState.USABLE:
        log.warning("The card cache is %s", cache.state.value)
    return cache.rows


def photo_audit(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Write card availability and photo count for each listing ID in the user-supplied ID lists."""
    tables = open_tables(spark, data)
    output = output or new_run_folder(spark, "photo-audit")
    return run_photo_audit(
        get_dropped_id_lists(tables["dropped_files"]), tables["card_pages"], output
    )


def photo_counts_for_ids(spark: SparkSession, data: TableInput) -> DataFrame:
    """Return the current photo count for each free-form listing ID in the ID lists."""
    tables = open_tables(spark, data)
    return photos.photo_counts_for_ids(
        get_dropped_id_lists(tables["dropped_files"]),
        cards.scan_cards(tables["card_pages"]),
    )


def card_change_history(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Merge successive crawls into a version history of each card's photo count."""
    return card_store.merge_card_history(
        open_tables(spark, data)["card_pages"], output or new_run_folder(spark, "cards")
    )


def photo_change_effect(spark: SparkSession, data: TableInput) -> DataFrame:
    """Compare each listing's click-through rate in the weeks before and after a photo change."""
    tables = open_tables(spark, data)
    versions = card_history.card_versions(cards.scan_cards(tables["card_pages"]))
    return card_history.photo_change_effect(
        card_history.photo_changes(versions), tables["funnel_daily"]
    )
