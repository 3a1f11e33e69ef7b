"""Stateful settlement streams that match deliveries to order lines and fees to deliveries."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.sums import totals
from shelfpulse.jobs.stages import run_concurrently
from shelfpulse.operators.joins import drop_null_keys
from shelfpulse.operators.settlements import (
    ACQUIRING,
    DELIVERED,
    LINE_SUM_COLUMNS,
    get_first_deliveries,
    is_operation,
    match_deliveries,
    get_order_line_metrics,
    release_fees,
)
from shelfpulse.sources.schemas import (
    AMOUNT,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    columns,
    extend_schema,
)
from shelfpulse.sources.stores import VersionedTable
from shelfpulse.sources.tables import Tables
from shelfpulse.streaming.job import StreamJob
from shelfpulse.workspace import materialize

log = logging.getLogger(__name__)

PENDING_SCHEMA = columns(operation_id=LONG, posting_id=TEXT, loaded_at=TIMESTAMP)
MATCH_SCHEMA = extend_schema(
    PENDING_SCHEMA, line_count=LONG, goods_cost=AMOUNT, vat_pct=INT
)
LINE_SCHEMA = columns(
    posting_id=TEXT,
    loaded_at=TIMESTAMP,
    line_count=LONG,
    reduced_lines=LONG,
    goods_cost=AMOUNT,
)
WATERMARK_SCHEMA = columns(operations_until=TIMESTAMP, lines_until=TIMESTAMP)
FEE_SCHEMA = columns(
    operation_id=LONG,
    posting_id=TEXT,
    amount=AMOUNT,
    loaded_at=TIMESTAMP,
    status=TEXT,
    released_at=TIMESTAMP,
)
DELIVERY_SCHEMA = columns(posting_id=TEXT, delivered_at=TIMESTAMP)

MATCH_WINDOW = timedelta(days=14)


def _is_order_line() -> Column:
    return F.col("line_count").isNotNull()


def _aggregate_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("posting_id", "loaded_at").agg(*totals(*LINE_SUM_COLUMNS))


def _store_pending_rows(
    table: VersionedTable, new_rows: DataFrame, is_expired: Column, batch_id: int
) -> None:
    """Append pending rows to a state table. Expired rows are removed from storage at the next compaction."""
    if (batch_id + 1) % table.compact_after:
        table.append(new_rows.filter(~is_expired), batch_id)
    else:
        table.replace(
            table.read(before=batch_id).unionByName(new_rows).filter(~is_expired),
            batch_id,
        )


class SettlementMatchingStream(StreamJob):
    """Enrich deliveries with the VAT rate and cost of the order lines that arrive within ``wait`` of them.

    Each stream must arrive in ``loaded_at`` order, but the lag between them is unbounded. A delivery is buffered
    until the order line watermark passes its window, then matched and appended to ``matched`` exactly once.
    A line is evicted when no pending or future delivery can match it. A batch writes only its own new rows and
    matches only the deliveries whose windows it closes, regardless of how many are pending.

    Spark's built-in stream-stream join would pair every delivery of a posting with every line, and would not
    emit the deliveries that are still pending when the input ends.
    """

    def __init__(
        self,
        tables: Tables,
        output: str,
        files_per_batch: int | None = None,
        wait: timedelta = MATCH_WINDOW,
    ) -> None:
        super().__init__(tables, output, files_per_batch)
        self.wait = wait
        self.matched = self._table("matched", MATCH_SCHEMA)
        self._waiting = self._table("waiting", PENDING_SCHEMA)
        self._lines = self._table("lines", LINE_SCHEMA)
        self.clock = self._table("clock", WATERMARK_SCHEMA)

    def source(self) -> DataFrame:
        operations = self._stream("settlements").select(
            "operation_id", "operation_type", "posting_id", "loaded_at"
        )
        return operations.unionByName(
            get_order_line_metrics(self._stream("postings")), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        if batch_id > 0:
            self._warn_if_out_of_order(batch_df, batch_id)
        watermarks = self._advanced_clock(batch_df, batch_id)
        deliveries = batch_df.filter(is_operation(DELIVERED)).select(
            *PENDING_SCHEMA.names
        )
        lines = _aggregate_lines(batch_df.filter(_is_order_line()))
        closed_deliveries = (
            self.waiting(batch_id)
            .unionByName(deliveries)
            .filter(self._is_closed(watermarks))
        )
        candidate_lines = self.lines(
            batch_id, closed_deliveries.select("posting_id")
        ).unionByName(lines)
        run_concurrently(
            self.tables.spark,
            lambda: self.matched.append(
                match_deliveries(closed_deliveries, candidate_lines, self.wait),
                batch_id,
            ),
            lambda: _store_pending_rows(
                self._waiting, deliveries, self._is_closed(watermarks), batch_id
            ),
            lambda: _store_pending_rows(
                self._lines, lines, self._is_expired(watermarks), batch_id
            ),
        )
        # Write the watermarks last: they act as the commit marker for all tables in this batch.
        self.clock.replace(watermarks, batch_id)

    def result(self) -> DataFrame:
        next_batch_id = self.clock.latest_version() + 1
        provisional_matches = match_deliveries(
            self.waiting(next_batch_id), self.lines(next_batch_id), self.wait
        )
        return (
            self.matched.read(before=next_batch_id)
            .unionByName(provisional_matches)
            .drop("loaded_at")
        )

    def waiting(self, before: int | None = None) -> DataFrame:
        """Return the deliveries whose match window is open, either now or before the given batch."""
        return self._waiting.read(before).filter(
            ~self._is_closed(self.clock.read(before))
        )

    def lines(
        self, before: int | None = None, postings: DataFrame | None = None
    ) -> DataFrame:
        """Return unexpired order lines summed by posting and arrival time, optionally filtered to ``postings``."""
        return _aggregate_lines(
            self._lines.read(before, postings).filter(
                ~self._is_expired(self.clock.read(before))
            )
        )

    def _is_closed(self, watermarks: DataFrame) -> Column:
        cutoff = watermarks.select(F.col("lines_until") - F.lit(self.wait)).scalar()
        return F.col("posting_id").isNull() | (F.col("loaded_at") < cutoff).eqNullSafe(
            True
        )

    def _is_expired(self, watermarks: DataFrame) -> Column:
        earliest_delivery = F.least(
            "operations_until", F.col("lines_until") - F.lit(self.wait)
        )
        cutoff = (
            watermarks.dropna().select(earliest_delivery - F.lit(self.wait)).scalar()
        )
        return (F.col("loaded_at") < cutoff).eqNullSafe(True)

    def _warn_if_out_of_order(self, batch_df: DataFrame, batch_id: int) -> None:
        watermarks = self.clock.read(before=batch_id)
        operations_until, lines_until = (
            watermarks.select(name).scalar() for name in WATERMARK_SCHEMA.names
        )
        late_count = batch_df.filter(
            F.col("loaded_at")
            < F.when(_is_order_line(), lines_until).otherwise(operations_until)
        ).count()
        if late_count:
            log.warning(
                "Batch %d has %d rows out of order; matches that they belong to may be closed",
                batch_id,
                late_count,
            )

    def _advanced_clock(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated watermarks as one row with the latest ``loaded_at`` seen on each stream."""
        arrival_times = batch_df.select(
            F.when(~_is_order_line(), F.col("loaded_at")),
            F.when(_is_order_line(), F.col("loaded_at")),
        )
        timestamps = self.clock.read(before=batch_id).union(arrival_times)
        return materialize(
            timestamps.agg(
                *(F.max(name).alias(name) for name in WATERMARK_SCHEMA.names)
            )
        )


class AcquiringReleaseStream(StreamJob):
    """Store one row per acquiring fee, pending until its posting has a delivery. Either may arrive first."""

    def __init__(
        self, tables: Tables, output: str, files_per_batch: int | None = None
    ) -> None:
        super().__init__(tables, output, files_per_batch)
        self.fees = self._table("fees", FEE_SCHEMA, ["operation_id"])
        self.deliveries = self._table("deliveries", DELIVERY_SCHEMA, ["posting_id"])

    def source(self) -> DataFrame:
        operations = self._stream("settlements").filter(
            is_operation(ACQUIRING, DELIVERED)
        )
        return operations.select(
            "operation_id", "operation_type", "posting_id", "amount", "loaded_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Re-evaluate all fees for the batch's postings, since a late-arriving delivery can move a release earlier."""
        postings = drop_null_keys(batch_df, "posting_id").select("posting_id")
        deliveries = self.deliveries.read(
            before=batch_id, matching=postings
        ).unionByName(get_first_deliveries(batch_df))
        first_deliveries = materialize(
            deliveries.groupBy("posting_id").agg(
                F.min("delivered_at").alias("delivered_at")
            )
        )
        new_fees = batch_df.filter(is_operation(ACQUIRING))
        fees = self.fees.read(before=batch_id, matching=postings).unionByName(
            new_fees, allowMissingColumns=True
        )
        run_concurrently(
            self.tables.spark,
            lambda: self.deliveries.upsert(first_deliveries, batch_id),
            lambda: self.fees.upsert(release_fees(fees, first_deliveries), batch_id),
        )

    def result(self) -> DataFrame:
        return self.fees.read().drop("loaded_at")
