"""Small jobs that each compute and write one result for downstream consumers."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.jobs.stages import run_concurrently
from shelfpulse.operators import photo_audit
from shelfpulse.operators.assortment import attach_group_owner, facet_values, goods
from shelfpulse.operators.cards import card_items, scan_cards
from shelfpulse.operators.listing_map import audit_listing_map, proposed_links
from shelfpulse.operators.ordering import order_by_key
from shelfpulse.operators.report import status_counts
from shelfpulse.operators.sketches import stock_sketches
from shelfpulse.operators.stock import clean_stock
from shelfpulse.sources.schemas import BYTES, DATE, LONG, TEXT, TIMESTAMP, columns
from shelfpulse.sources.sinks import ReportFolder, read_output, write_output
from shelfpulse.sources.stores import VersionedTable
from shelfpulse.sources.tables import Tables
from shelfpulse.workspace import materialize

log = logging.getLogger(__name__)

FACET_SCHEMA = columns(
    facet=TEXT, value=TEXT, value_no=LONG, value_count=LONG, refreshed_at=TIMESTAMP
)
SKETCH_SCHEMA = columns(
    marketplace=TEXT, dt=DATE, item_sketch=BYTES, variant_sketch=BYTES
)


def export_metrics(metrics_df: DataFrame, folder: ReportFolder, name: str) -> DataFrame:
    """Write the raw result of a base query sorted by ``item_id`` and read it back."""
    folder.write(name, order_by_key(metrics_df, "item_id"))
    return folder.read(metrics_df.sparkSession, name, metrics_df.schema)


def export_item_days(days: DataFrame, output: str) -> DataFrame:
    """Rebuild the daily item table and read it back. Rewrites all days, as late-arriving prices affect later days."""
    write_output(days.hint("rebalance", "dt"), output, "item_days", partition_by=["dt"])
    return read_output(days.sparkSession, output, "item_days", days.schema).select(
        *days.columns
    )


def facet_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/facet_values", FACET_SCHEMA)


def refresh_facet_values(
    tables: Tables, output: str, refreshed_at: datetime | None = None
) -> DataFrame:
    """Overwrite the stored facet values, adding a refresh timestamp, and return them."""
    facets_df = facet_values(
        attach_group_owner(goods(tables["assortment"]), tables["group_owners"])
    )
    table = facet_table(tables.spark, output)
    table.replace(
        facets_df.withColumn(
            "refreshed_at", F.lit((refreshed_at or datetime.now()).isoformat())
        )
    )
    return table.read()


def write_photo_audit(
    audit_df: DataFrame, output: str, file_format: str = "parquet"
) -> None:
    """Write the matched ids with their photo counts, and the ids without a card, each in request order."""
    run_concurrently(
        audit_df.sparkSession,
        lambda: write_output(
            photo_audit.found_cards(audit_df), output, "photos_found", file_format
        ),
        lambda: write_output(
            photo_audit.missing_ids(audit_df), output, "photos_not_found", file_format
        ),
    )


def run_photo_audit(
    request_df: DataFrame,
    pages_df: DataFrame,
    output: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Audit the listing ids in ``request_df`` and write the result. Raise ``ValueError`` if it contains no ids."""
    audit_df = materialize(photo_audit.photo_audit(request_df, scan_cards(pages_df)))
    counts = dict(status_counts(audit_df, "status").collect())
    if not counts:
        raise ValueError("the request holds no listing id")
    write_photo_audit(audit_df, output, file_format)
    found_count = counts.get(photo_audit.FOUND, 0)
    missing_count = counts.get(photo_audit.NOT_FOUND, 0)
    log.info(
        "Photo audit: %d ids requested, %d found, %d not found",
        found_count + missing_count,
        found_count,
        missing_count,
    )
    return audit_df.orderBy("request_no")


def write_worklists(worklist_df: DataFrame, folder: ReportFolder) -> None:
    """Write one partition per manager, sorted by priority. Large lists span several sequentially numbered files.

    Manager names are entered manually, so the partition key is a path-safe slug plus a hash that prevents
    collisions between similar names. The original name stays in the ``manager`` column.
    """
    slug = F.left(F.regexp_replace("manager", "[^A-Za-z0-9]+", "_"), F.lit(60))
    keyed_df = worklist_df.withColumn(
        "list", F.concat_ws("-", slug, F.hex(F.xxhash64("manager")))
    )
    folder.write(
        "worklists", keyed_df.orderBy("list", "priority"), partition_by=["list"]
    )


def repair_listing_map(
    tables: Tables, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Audit the main marketplace's listing map and write the missing links to ``proposed_links``."""
    audit_df = materialize(
        audit_listing_map(
            tables["listings"], card_items(tables["card_pages"]), tables["funnel_daily"]
        )
    )
    write_output(proposed_links(audit_df), output, "proposed_links", file_format)
    return audit_df


def sketch_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/stock_sketches", SKETCH_SCHEMA, ["marketplace", "dt"]
    )


def store_stock_sketches(stock_df: DataFrame, output: str) -> DataFrame:
    """Upsert the sketches for the days in ``stock_df`` and return all stored sketches."""
    table = sketch_table(stock_df.sparkSession, output)
    table.upsert(stock_sketches(clean_stock(stock_df)))
    return table.read()
