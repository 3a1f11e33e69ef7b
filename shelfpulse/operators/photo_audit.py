"""Photo counts for listing ids parsed from a free-form text file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.text import canonical_id, extract_ids
from shelfpulse.operators.cards import earliest_cards, requested_cards
from shelfpulse.operators.ordering import number_rows
from shelfpulse.sources.sheets import repartition_text_chunks

FOUND, NOT_FOUND = "found", "not_found"
ID_SEPARATORS = r"\s,;"


def parse_distinct_ids(texts: DataFrame) -> DataFrame:
    """Extract the distinct ids from ``texts`` and assign a ``request_no`` in order of first occurrence."""
    chunks = repartition_text_chunks(texts, ["place"], unbroken="[0-9]*+")
    matches = chunks.select(
        "place",
        "chunk_no",
        F.posexplode(extract_ids("text")).alias("pos", "listing_id"),
    )
    first_matches = matches.groupBy("listing_id").agg(
        F.min(F.struct("place", "chunk_no", "pos")).alias("first")
    )
    return number_rows(first_matches, [], ["first"], "request_no").drop("first")


def photo_audit(texts: DataFrame, cards: DataFrame) -> DataFrame:
    """Report whether each requested id has a card, along with the raw photo count of its earliest card."""
    counts = earliest_cards(cards).select(
        F.col("listing_id").cast("string").alias("listing_id"), "photo_count"
    )
    status = F.when(F.col("photo_count").isNotNull(), FOUND).otherwise(NOT_FOUND)
    audit = parse_distinct_ids(texts).join(counts, "listing_id", "left")
    return audit.select(
        "listing_id", "request_no", status.alias("status"), "photo_count"
    )


def found_cards(audit: DataFrame) -> DataFrame:
    """Return the ids that have a card, including cards without photos, in request order."""
    return audit.filter(F.col("status") == FOUND).orderBy("request_no").drop("status")


def missing_ids(audit: DataFrame) -> DataFrame:
    """Return the ids without a card, in request order."""
    return (
        audit.filter(F.col("status") == NOT_FOUND)
        .orderBy("request_no")
        .select("listing_id", "request_no")
    )


def photo_counts_for_ids(texts: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the current photo count for every numeric token in ``texts``, defaulting to 0."""
    chunks = repartition_text_chunks(texts, ["place"], unbroken=f"[^{ID_SEPARATORS}]*+")
    tokens = chunks.select(
        F.explode(F.split("text", f"[{ID_SEPARATORS}]+")).alias("piece")
    )
    ids = tokens.select(canonical_id("piece").alias("listing_id"))
    return requested_cards(cards, ids).select("listing_id", "photo_count")
