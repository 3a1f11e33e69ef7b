"""Streaming job that maintains the latest card for each listing as new pages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.operators.cards import (
    invalid_pages,
    valid_cards,
    latest_cards,
    unpack_pages,
)
from shelfpulse.sources.schemas import BOOLEAN, INT, LONG, TEXT, TIMESTAMP, columns
from shelfpulse.sources.tables import Tables
from shelfpulse.streaming.job import StreamJob
from shelfpulse.workspace import materialize

CARD_SCHEMA = columns(
    listing_id=LONG,
    page_no=LONG,
    photo_count=INT,
    created_at=TEXT,
    seen_count=LONG,
    pos=INT,
)
QUARANTINE_SCHEMA = columns(
    page_no=LONG,
    fetched_at=TIMESTAMP,
    reason=TEXT,
    error_text=TEXT,
    retryable=BOOLEAN,
    body=TEXT,
)


class CardStream(StreamJob):
    """Upserts cards with their page number and position, so a late, lower-numbered page cannot overwrite them."""

    def __init__(
        self, tables: Tables, output: str, files_per_batch: int | None = None
    ) -> None:
        super().__init__(tables, output, files_per_batch)
        self.cards = self._table("cards", CARD_SCHEMA, ["listing_id"])
        self.quarantine = self._table("quarantine", QUARANTINE_SCHEMA)

    def source(self) -> DataFrame:
        return unpack_pages(self._stream("card_pages"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        unpacked_df = materialize(batch_df)
        self.quarantine.append(invalid_pages(unpacked_df), batch_id)
        self.cards.fold(latest_cards(valid_cards(unpacked_df)), latest_cards, batch_id)

    def result(self) -> DataFrame:
        return self.cards.read().drop("pos")
