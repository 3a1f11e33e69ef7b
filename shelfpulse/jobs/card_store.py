"""Storage for card data: quarantined pages, the snapshot and the version history."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.jobs.stages import optional_stage, run_concurrently
from shelfpulse.operators import card_history, cards
from shelfpulse.operators.card_history import VERSION_COLUMNS, VERSION_KEY
from shelfpulse.operators.cards import CacheState
from shelfpulse.operators.ordering import order_by_key
from shelfpulse.sources.schemas import INT, LONG, TEXT, TIMESTAMP, columns
from shelfpulse.sources.sinks import write_output
from shelfpulse.sources.stores import VersionedTable
from shelfpulse.sources.tables import Tables
from shelfpulse.workspace import materialize

log = logging.getLogger(__name__)

QUARANTINE = "card_quarantine"
SNAPSHOT_SCHEMA = columns(listing_id=LONG, photo_count=INT, created_at=TEXT)
HISTORY_SCHEMA = columns(
    listing_id=LONG,
    version_no=INT,
    photo_count=INT,
    seen_count=LONG,
    updated_at=TEXT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    last_page_no=LONG,
)
OBSERVATION_SCHEMA = columns(
    listing_id=LONG,
    page_no=LONG,
    pos=INT,
    photo_count=INT,
    updated_at=TEXT,
    fetched_at=TIMESTAMP,
)


class BadPagesError(RuntimeError):
    """Raised in strict mode when card pages failed or are unreadable."""


class CardData(NamedTuple):
    """``listing_id``, ``photo_count`` and ``created_at`` per listing, and whether they came from the cache."""

    rows: DataFrame
    from_cache: bool


def _raise_on_bad_pages(invalid_df: DataFrame) -> None:
    count, first_page = invalid_df.agg(F.count("*"), F.min("page_no")).first()
    if count:
        raise BadPagesError(
            f"{count} card pages failed or are unreadable, starting with page {first_page}"
        )


def validate_card_pages(
    pages_df: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Assign each page a status and quarantine invalid pages. In ``strict`` mode, raise if any are invalid."""
    validated_df = materialize(cards.validate_pages(pages_df).drop("cards"))
    write_output(cards.invalid_pages(validated_df), output, QUARANTINE)
    if strict:
        _raise_on_bad_pages(cards.invalid_pages(validated_df))
    return validated_df.select(*cards.VALIDATION_COLUMNS)


def load_latest_cards(
    pages_df: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Return the latest card per listing and quarantine invalid pages, parsing the JSON only once."""
    unpacked_df = materialize(cards.unpack_pages(pages_df))
    with optional_stage("quarantine"):
        write_output(cards.invalid_pages(unpacked_df), output, QUARANTINE)
    if strict:
        _raise_on_bad_pages(cards.invalid_pages(unpacked_df))
    return cards.latest_cards(cards.valid_cards(unpacked_df))


def _snapshot_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/card_snapshot", SNAPSHOT_SCHEMA)


def read_card_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest committed snapshot, or return an empty DataFrame if there is none."""
    return _snapshot_table(spark, output).read()


def write_card_snapshot(
    ids_df: DataFrame, latest_cards_df: DataFrame, output: str
) -> None:
    """Overwrite the snapshot with the cards for the listings in ``ids_df``, using placeholders for missing cards."""
    snapshot_df = materialize(cards.fill_missing_cards(ids_df, latest_cards_df))
    _snapshot_table(ids_df.sparkSession, output).replace(
        order_by_key(snapshot_df, "listing_id")
    )
    if log.isEnabledFor(logging.INFO):
        requested_count, found_count = snapshot_df.agg(
            F.count("*"), F.count_if("found")
        ).first()
        log.info(
            "Card snapshot saved: %d listings found, %d not found",
            found_count,
            requested_count - found_count,
        )


def _read_cached_cards(tables: Tables) -> DataFrame | None:
    """Read cards from the cache sheets, or return None if the cache is missing or invalid."""
    with optional_stage("card cache"):
        cache = cards.load_card_cache(tables["dropped_files"])
        if cache.state is CacheState.USABLE:
            return cache.as_snapshot()
        log.warning(
            "The card cache is %s; rebuilding it from the card pages", cache.state.value
        )
    return None


def load_card_data(
    tables: Tables, output: str, use_cache: bool = False, strict: bool = False
) -> CardData:
    """Load a report's card data from the cache sheets if requested and valid, otherwise from the raw pages.

    The cache never expires and cache misses are not filled: when it is used, no pages are read. An earlier run's
    snapshot is not used as a fallback, since that run may have covered different listings.
    """
    cached_df = _read_cached_cards(tables) if use_cache else None
    if cached_df is not None:
        return CardData(cached_df, from_cache=True)
    return CardData(
        load_latest_cards(tables["card_pages"], output, strict), from_cache=False
    )


def merge_card_history(pages_df: DataFrame, output: str) -> DataFrame:
    """Merge unprocessed pages into the card history and return it. Pages may arrive out of order.

    Each page is parsed only once. In-order pages extend a listing's history from its current version. A late-arriving
    page causes the listing's versions to be recomputed from stored observations, which never reduces the version count.
    """
    spark = pages_df.sparkSession
    history_table = VersionedTable(
        spark, f"{output}/card_history", HISTORY_SCHEMA, VERSION_KEY
    )
    observations_table = VersionedTable(
        spark, f"{output}/card_sightings", OBSERVATION_SCHEMA
    )
    merged_pages_table = VersionedTable(
        spark, f"{output}/card_history_pages", columns(page_no=LONG)
    )
    commit_version = history_table.latest_version() + 1

    new_pages_df = pages_df.join(
        merged_pages_table.read(before=commit_version), "page_no", "left_anti"
    )
    observations_df = materialize(
        cards.scan_cards(new_pages_df).select(*OBSERVATION_SCHEMA.names)
    )
    if commit_version == 0:
        versions_df = card_history.card_versions(observations_df)
    else:
        current_df = history_table.read().filter(F.col("valid_to").isNull())
        late_listings_df = materialize(
            card_history.listings_with_late_cards(observations_df, current_df)
        )
        replay_df = observations_table.read(
            before=commit_version, matching=late_listings_df
        )
        versions_df = card_history.incremental_versions(
            observations_df.unionByName(replay_df),
            current_df.join(late_listings_df, "listing_id", "left_anti"),
        )
    run_concurrently(
        spark,
        lambda: observations_table.append(observations_df, commit_version),
        lambda: merged_pages_table.append(new_pages_df, commit_version),
    )
    # Write the history last: its version number acts as the commit marker for the other two writes.
    history_table.upsert(card_history.with_valid_to(versions_df), commit_version)
    return history_table.read().select(*VERSION_COLUMNS)
