"""Queries for catalog items, owners and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.exports import refresh_facet_values, repair_listing_map
from shelfpulse.operators import assortment, listings
from shelfpulse.operators.managers import manager_lookup
from shelfpulse.operators.metrics import catalog_items
from shelfpulse.operators.reconcile import source_coverage
from shelfpulse.params import ReportParams
from shelfpulse.plans.common import PARAMS, TableInput, open_tables, get_period_traffic
from shelfpulse.workspace import new_run_folder


def item_dimension(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Return one cleaned row per sellable item, with its attributes, group owner and size count."""
    return catalog_items(open_tables(spark, data), params)


def item_variants(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Return each sellable item's barcoded size variants, with the item's attributes."""
    tables = open_tables(spark, data)
    sizes = assortment.barcode_sizes(tables["barcodes"], params.entity)
    return assortment.item_variants(
        catalog_items(tables, params).drop("catalog_sizes"), sizes
    )


def primary_listing(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Return each listed item's primary listing, which the report uses for traffic metrics."""
    return listings.primary_listing(
        open_tables(spark, data)["listings"], params.marketplace
    )


def facet_values(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Refresh the stored facet values available in the report's filters."""
    return refresh_facet_values(
        open_tables(spark, data), output or new_run_folder(spark, "facets")
    ).drop("refreshed_at")


def manager_lookup_load(spark: SparkSession, data: TableInput) -> DataFrame:
    """Load the manually maintained manager sheet as a lookup from product group to manager."""
    return manager_lookup(open_tables(spark, data)["dropped_files"])


def brand_owner(spark: SparkSession, data: TableInput) -> DataFrame:
    """Look up each item's owner by product group and brand, and flag mismatches with the group owner."""
    tables = open_tables(spark, data)
    return assortment.brand_owner(
        assortment.goods(tables["assortment"]), tables["group_owners"]
    )


def assortment_conflicts(spark: SparkSession, data: TableInput) -> DataFrame:
    """Find items whose catalog rows have conflicting attribute values."""
    return assortment.assortment_conflicts(
        assortment.goods(open_tables(spark, data)["assortment"])
    )


def sku_categories(spark: SparkSession, data: TableInput) -> DataFrame:
    """Return current items with their category and parent category on the main marketplace."""
    return listings.sku_categories(open_tables(spark, data)["listings"])


def listing_families(
    spark: SparkSession, data: TableInput, params: ReportParams = PARAMS
) -> DataFrame:
    """Group items connected by shared listings and aggregate their traffic without double counting."""
    tables = open_tables(spark, data)
    links = listings.listing_links(tables["listings"], params.marketplace)
    return listings.listing_families(links, get_period_traffic(tables, params))


def listing_map_repair(
    spark: SparkSession, data: TableInput, output: str | None = None
) -> DataFrame:
    """Validate listing-to-item mappings against cards, suggest missing mappings, and report the affected traffic."""
    return repair_listing_map(
        open_tables(spark, data), output or new_run_folder(spark, "listing-map")
    )


def join_coverage(spark: SparkSession, data: TableInput) -> DataFrame:
    """Measure join coverage: traffic to listings, stock and sales to the catalog, and items to costs."""
    return source_coverage(open_tables(spark, data))
