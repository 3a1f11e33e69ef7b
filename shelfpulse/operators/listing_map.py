"""Validation of the listing-to-item mapping against the item codes on product cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.sums import totals
from shelfpulse.functions.text import clean_code_or_null
from shelfpulse.operators.joins import drop_null_keys, zero_fill
from shelfpulse.params import MAIN_MARKETPLACE

RECOVERABLE = "recoverable"

_TRAFFIC_COLUMNS = ("impressions", "orders")


def _compare_link_and_card_items(
    listings: DataFrame, card_items: DataFrame
) -> DataFrame:
    """Compare links and cards per listing and item, to avoid collecting all items of a widely shared listing."""
    links = drop_null_keys(listings, "listing_id").select(
        "listing_id", clean_code_or_null("item_id").alias("item_id")
    )
    unioned = links.selectExpr("*", "true AS linked", "false AS on_card").union(
        card_items.selectExpr("listing_id", "card_item", "false", "true")
    )
    pairs = unioned.groupBy("listing_id", "item_id").agg(
        *(F.max(flag).alias(flag) for flag in ("linked", "on_card"))
    )
    item_id = F.col("item_id")
    is_linked = F.col("linked")
    is_on_card = F.col("on_card")
    return pairs.groupBy("listing_id").agg(
        F.count(F.when(is_linked, item_id)).alias("linked_items"),
        F.max(F.when(is_on_card, item_id)).alias("card_item"),
        F.max(is_linked & is_on_card).alias("card_is_linked"),
    )


def audit_listing_map(
    listings: DataFrame,
    card_items: DataFrame,
    funnel: DataFrame,
    marketplace: str = MAIN_MARKETPLACE,
) -> DataFrame:
    """Return the audit outcome and total traffic for every listing that has a link, a card or traffic.

    The ``outcome`` is ``unknown`` if neither the links nor the card identify an item, ``recoverable`` if only the card
    does, ``unconfirmed`` if only the links do, ``conflict`` if the card's item is not a linked item, ``shared`` if it
    is one of several linked items, and ``agreed`` otherwise.
    """
    comparison = _compare_link_and_card_items(
        listings.filter(F.col("marketplace") == marketplace), card_items
    )
    traffic = (
        drop_null_keys(funnel, "listing_id")
        .groupBy("listing_id")
        .agg(*totals(*_TRAFFIC_COLUMNS))
    )
    joined = zero_fill(
        comparison.join(traffic, "listing_id", "full"),
        ["linked_items", *_TRAFFIC_COLUMNS],
    )
    is_unlinked = F.col("linked_items") == 0
    no_card_item = F.col("card_item").isNull()
    outcome = (
        F.when(is_unlinked & no_card_item, "unknown")
        .when(is_unlinked, RECOVERABLE)
        .when(no_card_item, "unconfirmed")
        .when(~F.col("card_is_linked"), "conflict")
        .when(F.col("linked_items") > 1, "shared")
        .otherwise("agreed")
    )
    return joined.select(
        "listing_id",
        "linked_items",
        "card_item",
        outcome.alias("outcome"),
        *_TRAFFIC_COLUMNS,
    )


def proposed_links(audit: DataFrame) -> DataFrame:
    """Return the missing links that can be recovered from cards, with the traffic each would add to the report."""
    return audit.filter(F.col("outcome") == RECOVERABLE).select(
        "listing_id", "card_item", *_TRAFFIC_COLUMNS
    )
