"""The links between the retailer's items and the marketplaces' listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.rates import safe_divide
from shelfpulse.functions.sums import coalesce_zero, total
from shelfpulse.functions.text import clean_code
from shelfpulse.operators.components import connected_components
from shelfpulse.operators.joins import lookup_join, drop_null_keys
from shelfpulse.params import MAIN_MARKETPLACE, SECOND_MARKETPLACE
from shelfpulse.workspace import materialize


def _item_listings(listings: DataFrame, marketplace: str) -> DataFrame:
    filtered = drop_null_keys(listings, "item_id").filter(
        F.col("marketplace") == marketplace
    )
    return filtered.withColumn("item_id", clean_code("item_id"))


def listing_links(
    listings: DataFrame, marketplace: str = MAIN_MARKETPLACE
) -> DataFrame:
    """Return the distinct item-listing pairs on one marketplace, whether current or not."""
    return (
        drop_null_keys(_item_listings(listings, marketplace), "listing_id")
        .select("item_id", "listing_id")
        .distinct()
    )


def primary_listing(
    listings: DataFrame, marketplace: str = MAIN_MARKETPLACE
) -> DataFrame:
    """Return the minimum ``listing_id`` per listed item. The report counts traffic for this listing only."""
    return (
        _item_listings(listings, marketplace)
        .groupBy("item_id")
        .agg(F.min("listing_id").alias("listing_id"))
    )


def primary_item(listings: DataFrame, marketplace: str = MAIN_MARKETPLACE) -> DataFrame:
    """Return the minimum ``item_id`` per listing, for metrics that must not double-count shared listings."""
    return (
        _item_listings(listings, marketplace)
        .groupBy("listing_id")
        .agg(F.min("item_id").alias("item_id"))
    )


def current_skus(
    listings: DataFrame, marketplace: str = SECOND_MARKETPLACE
) -> DataFrame:
    """Return the distinct pairs of current ``sku`` and item, with their market niche."""
    current = _item_listings(listings, marketplace).filter(F.col("is_current") == 1)
    return current.groupBy(F.col("listing_id").alias("sku"), "item_id").agg(
        F.max("niche").alias("niche")
    )


def sku_categories(
    listings: DataFrame, marketplace: str = MAIN_MARKETPLACE
) -> DataFrame:
    """Return the category and parent category of every current listing row that has a category."""
    current = listings.filter(
        (F.col("marketplace") == marketplace) & (F.col("is_current") == 1)
    )
    return drop_null_keys(current, "category").select(
        F.upper(F.trim("item_id")).alias("item_id"),
        "listing_id",
        "category",
        "parent_category",
    )


def site_price(listings: DataFrame, marketplace: str = SECOND_MARKETPLACE) -> DataFrame:
    """Return the latest buyer-facing price for each offer, breaking timestamp ties by highest price."""
    updates = drop_null_keys(
        listings.filter(F.col("marketplace") == marketplace).select(F.inline("prices")),
        "offer_id",
    )
    latest = F.max(
        F.struct("updated_at", F.col("buyer_price").alias("site_price"), "seller_price")
    )
    return (
        updates.groupBy("offer_id")
        .agg(latest.alias("latest"))
        .select("offer_id", "latest.*")
    )


def secondary_listing_traffic(links: DataFrame, traffic: DataFrame) -> DataFrame:
    """For items with several listings, compute the traffic missed by counting only the primary listing."""
    primary_impressions = coalesce_zero(F.min_by("impressions", "listing_id"))
    other_impressions = total("impressions") - primary_impressions
    return (
        lookup_join(links, traffic, "listing_id")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("listing_count"),
            F.min("listing_id").alias("primary_listing"),
            primary_impressions.alias("primary_impressions"),
            other_impressions.alias("other_impressions"),
            (total("orders") - coalesce_zero(F.min_by("orders", "listing_id"))).alias(
                "other_orders"
            ),
            safe_divide(other_impressions, total("impressions")).alias("missed_share"),
        )
        .filter(F.col("listing_count") > 1)
    )


def listing_families(links: DataFrame, traffic: DataFrame) -> DataFrame:
    """Group items that share listings, directly or transitively, and count each family's traffic once.

    Each item is connected to the listing's minimum ``item_id``, its anchor. This gives one edge per link no matter
    how many items share a listing. A listing and its traffic are counted only on the anchor's link.
    """
    anchors = links.groupBy("listing_id").agg(F.min("item_id").alias("anchor"))
    anchors = anchors.join(
        traffic.select("listing_id", "impressions"), "listing_id", "left"
    )
    edges = materialize(
        lookup_join(links, anchors, "listing_id", "inner").drop("listing_id")
    )
    is_anchor = F.col("item_id") == F.col("anchor")
    members = materialize(
        edges.groupBy("item_id")
        .agg(
            F.count_if(is_anchor).alias("listings"),
            total("impressions", is_anchor).alias("impressions"),
        )
        .join(
            connected_components(edges, "item_id", "anchor"),
            F.col("item_id") == F.col("node"),
            "left",
        )
        .select(
            "item_id",
            F.coalesce("root", "item_id").alias("family_id"),
            "listings",
            "impressions",
        )
    )
    families = members.groupBy("family_id").agg(
        F.count("*").alias("item_count"),
        total("listings").alias("listing_count"),
        total("impressions").alias("impressions"),
    )
    return lookup_join(members.select("item_id", "family_id"), families, "family_id")
