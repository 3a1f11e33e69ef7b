"""Parse product cards into typed rows from landed JSON pages or the cache sheets of earlier runs."""

from __future__ import annotations

from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.cards import (
    card_listing_id,
    extra_photos,
    is_json_true,
    json_string,
    parse_json_with_hash,
    photo_count,
    extract_valid_response,
)
from shelfpulse.functions.dates import card_date
from shelfpulse.functions.sums import coalesce_zero
from shelfpulse.functions.text import (
    SMALL_COUNT_PATTERN,
    clean_code_or_null,
    is_full_match,
    strip_whitespace,
)
from shelfpulse.operators.joins import lookup_join, prefilter_by_keys, drop_null_keys
from shelfpulse.sources.sheets import (
    CARD_CACHE,
    filter_files_by_kind,
    sheet_field,
    parse_sheet_lines,
)
from shelfpulse.workspace import materialize

OK = "ok"
EMPTY = "empty"
ERROR = "error"
UNREADABLE = "unreadable"

VALIDATION_COLUMNS = ("page_no", "status", "card_count", "error_text", "retryable")
RECORD_COLUMNS = (
    "page_no",
    "pos",
    "listing_id",
    "photo_count",
    "created_at",
    "updated_at",
    "card_created",
)


def _is_invalid_page() -> Column:
    return F.col("status").isin(ERROR, UNREADABLE)


def validate_pages(pages: DataFrame) -> DataFrame:
    """Assign each page a ``status``, keeping the ``cards`` of ``ok`` pages and the body and error of invalid ones.

    Duplicate JSON keys resolve to the last value. Spark only supports this through a session config, set here.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    response, body = F.col("answer"), F.col("body")
    status = (
        F.when(response.isNull(), UNREADABLE)
        .when(is_json_true(response["error"]), ERROR)
        .when(F.array_size(response["cards"]) > 0, OK)
        .otherwise(EMPTY)
    )
    cards = F.when(F.col("status") == OK, response["cards"])
    error_text = F.when(F.col("status") == ERROR, json_string(response["errorText"]))
    return (
        pages.withColumn("sealed", parse_json_with_hash(body))
        .withColumn("answer", extract_valid_response(F.col("sealed"), body))
        .withColumn("status", status)
        .select(
            "page_no",
            "fetched_at",
            "status",
            F.when(_is_invalid_page(), body).alias("body"),
            cards.alias("cards"),
            coalesce_zero(F.array_size(cards)).alias("card_count"),
            error_text.alias("error_text"),
            F.coalesce(F.lower(error_text).contains("timeout"), F.lit(False)).alias(
                "retryable"
            ),
        )
    )


def unpack_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per card. A page without cards yields one row with a null ``pos``.

    Jobs that need both :func:`valid_cards` and :func:`invalid_pages` should materialize this to parse only once.
    """
    card = F.col("card")
    page_columns = [
        "page_no",
        "fetched_at",
        "status",
        "error_text",
        "retryable",
        "body",
    ]
    return (
        validate_pages(pages)
        .select(*page_columns, F.posexplode_outer("cards").alias("pos", "card"))
        .select(
            *page_columns,
            "pos",
            card_listing_id(card).alias("listing_id"),
            photo_count(card).alias("photo_count"),
            F.coalesce(json_string(card["createdAt"]), F.lit("")).alias("created_at"),
            F.coalesce(json_string(card["updatedAt"]), F.lit("")).alias("updated_at"),
        )
    )


def valid_cards(unpacked: DataFrame) -> DataFrame:
    """Select the card rows from unpacked pages and add a display date. Duplicates are kept."""
    cards = drop_null_keys(unpacked, "pos").withColumn(
        "card_created", card_date(F.col("created_at"))
    )
    return cards.select(*RECORD_COLUMNS, "fetched_at")


def invalid_pages(validated: DataFrame) -> DataFrame:
    """Filter validated or unpacked pages to the failed and unreadable ones, with their body and a ``reason``."""
    return validated.filter(_is_invalid_page()).select(
        "page_no",
        "fetched_at",
        F.col("status").alias("reason"),
        "error_text",
        "retryable",
        "body",
    )


def scan_cards(pages: DataFrame) -> DataFrame:
    """Return one typed row per card from pages with status ``ok``."""
    return valid_cards(unpack_pages(pages))


def _sortable_card_struct() -> Column:
    """Build a card struct that sorts by page number, then position."""
    return F.struct("page_no", "pos", "photo_count", "created_at")


def earliest_cards(cards: DataFrame) -> DataFrame:
    """Return the earliest card record for each listing."""
    earliest = (
        drop_null_keys(cards, "listing_id")
        .groupBy("listing_id")
        .agg(F.min(_sortable_card_struct()).alias("card"))
    )
    return earliest.select("listing_id", "card.*")


def latest_cards(cards: DataFrame) -> DataFrame:
    """Return the latest card record and observation count for each listing. Can be reapplied to its own output."""
    seen_count = F.sum("seen_count") if "seen_count" in cards.columns else F.count("*")
    by_listing = drop_null_keys(cards, "listing_id").groupBy("listing_id")
    latest = by_listing.agg(
        F.max(_sortable_card_struct()).alias("card"), seen_count.alias("seen_count")
    )
    return latest.select("listing_id", "card.*", "seen_count")


def card_items(pages: DataFrame) -> DataFrame:
    """Return the item code on each listing's latest card as ``card_item``, with no fallback to earlier cards."""
    cards = validate_pages(pages).select(
        "page_no", F.posexplode_outer("cards").alias("pos", "card")
    )
    code = clean_code_or_null(json_string(F.col("card")["vendorCode"]))
    codes = cards.select(
        card_listing_id(F.col("card")).alias("listing_id"),
        "page_no",
        "pos",
        code.alias("card_item"),
    )
    latest_code = F.max_by("card_item", F.struct("page_no", "pos")).alias("card_item")
    return drop_null_keys(codes, "listing_id").groupBy("listing_id").agg(latest_code)


def fill_missing_cards(listing_ids: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per distinct requested listing: its card, or a placeholder with ``found`` set to false."""
    requested = (
        drop_null_keys(listing_ids, "listing_id").select("listing_id").distinct()
    )
    return requested.join(cards, "listing_id", "left").select(
        "listing_id",
        coalesce_zero("photo_count").alias("photo_count"),
        F.coalesce("created_at", F.lit("")).alias("created_at"),
        F.col("photo_count").isNotNull().alias("found"),
    )


def requested_cards(cards: DataFrame, listing_ids: DataFrame) -> DataFrame:
    """Return the latest card for each requested listing, even if an earlier record had more photos."""
    listing_ids = materialize(listing_ids.select("listing_id").distinct())
    return fill_missing_cards(
        listing_ids, latest_cards(prefilter_by_keys(cards, listing_ids, "listing_id"))
    )


def attach_cards(items: DataFrame, snapshot: DataFrame, photo_offset: int) -> DataFrame:
    """Add ``extra_photos`` and ``card_created``, defaulting to 0 and '' for items without a listing or a card."""
    joined = lookup_join(
        items, snapshot.select("listing_id", "photo_count", "created_at"), "listing_id"
    )
    return joined.withColumns(
        {
            "extra_photos": extra_photos("photo_count", photo_offset),
            "card_created": card_date(F.col("created_at")),
        }
    ).drop("photo_count", "created_at")


class CacheState(Enum):
    USABLE = "usable"
    MISSING = "missing"
    DAMAGED = "damaged"


class CardCache(NamedTuple):
    """The cache state and, if usable, its ``listing_key``, ``photo_count`` and ``created_at`` rows."""

    state: CacheState
    rows: DataFrame

    def as_snapshot(self) -> DataFrame:
        """Return the rows keyed by ``listing_id``, dropping keys that do not round-trip through a bigint cast."""
        keyed = self.rows.withColumn(
            "listing_id", F.col("listing_key").try_cast("bigint")
        )
        return keyed.filter(
            F.col("listing_id").cast("string") == F.col("listing_key")
        ).drop("listing_key")


def load_card_cache(files: DataFrame) -> CardCache:
    """Read the two- or three-column cache sheets. Any malformed photo count invalidates the whole cache."""
    sheets = filter_files_by_kind(files, CARD_CACHE)
    key, photos, created_at = (
        strip_whitespace(sheet_field(position)) for position in (1, 2, 3)
    )
    lines = parse_sheet_lines(sheets).select(
        "file_no",
        "line_no",
        key.alias("listing_key"),
        photos.alias("photos"),
        created_at.alias("created_at"),
    )
    lines = lines.filter(F.col("listing_key") != "")

    parsed_count = coalesce_zero(F.col("photos").try_cast("int")).alias("photo_count")
    latest = lines.groupBy("listing_key").agg(
        F.max(F.struct("file_no", "line_no", parsed_count, "created_at")).alias("line"),
        F.max(~is_full_match(F.col("photos"), f"({SMALL_COUNT_PATTERN})?")).alias(
            "damaged"
        ),
    )
    latest = materialize(latest)
    corruption_flags = latest.select("damaged").unionByName(
        sheets.select(F.lit(False).alias("damaged"))
    )
    is_corrupt = corruption_flags.agg(F.max("damaged")).first()[0]
    state = {
        None: CacheState.MISSING,
        True: CacheState.DAMAGED,
        False: CacheState.USABLE,
    }[is_corrupt]
    rows = latest.select("listing_key", "line.photo_count", "line.created_at")
    return CardCache(state, rows if state is CacheState.USABLE else rows.limit(0))
