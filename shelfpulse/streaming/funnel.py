"""Streaming jobs for weekly funnel totals and the current week's item verdicts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.sums import totals
from shelfpulse.operators.funnel import COUNTERS, filter_by_period, weekly_funnel
from shelfpulse.operators.joins import drop_null_keys
from shelfpulse.operators.listings import primary_listing
from shelfpulse.operators.metrics import NO_OWNER, catalog_items, listed_metrics
from shelfpulse.operators.outliers import VERDICT_INPUTS, item_verdicts
from shelfpulse.operators.stock import (
    clean_stock,
    filter_snapshot,
    aggregate_stock_levels,
)
from shelfpulse.params import ReportParams
from shelfpulse.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, columns
from shelfpulse.sources.stores import VersionedTable
from shelfpulse.sources.tables import Tables
from shelfpulse.streaming.job import StreamJob
from shelfpulse.workspace import materialize

_COUNTER_TYPES = dict.fromkeys(COUNTERS, LONG)


class WeeklyFunnelStream(StreamJob):
    """Aggregate funnel totals per listing and week. No watermark is set, so late data always updates its week."""

    output_mode = "update"

    @property
    def weeks(self) -> VersionedTable:
        schema = columns(
            listing_id=LONG,
            week_start=DATE,
            **_COUNTER_TYPES,
            ctr=DOUBLE,
            cr=DOUBLE,
            late_rows=LONG,
        )
        return self._table("weeks", schema, ["listing_id", "week_start"])

    def source(self) -> DataFrame:
        return weekly_funnel(self._stream("funnel_daily"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weeks.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.weeks.read()


class ItemVerdictStream(StreamJob):
    """Update the item verdicts for one report period as funnel and stock rows arrive.

    The state holds one running total per listing and one per item and size. Any row can change a benchmark, so
    all verdicts are recomputed from these totals after each batch. The totals are specific to one marketplace
    and period, so each combination has its own folder under ``output``.
    """

    _TOTAL_KEYS = ("listing_id", "item_id", "size")

    def __init__(
        self,
        tables: Tables,
        output: str,
        params: ReportParams,
        files_per_batch: int | None = None,
    ) -> None:
        folder = (
            f"{output}/{params.marketplace}_{params.period.start}_{params.period.end}"
        )
        super().__init__(tables, folder, files_per_batch)
        self.params = params
        totals_schema = columns(
            listing_id=LONG,
            item_id=TEXT,
            size=TEXT,
            **_COUNTER_TYPES,
            qty=LONG,
            rows_with_units=LONG,
        )
        verdicts_schema = columns(
            item_id=TEXT,
            **_COUNTER_TYPES,
            stock_qty=LONG,
            eligible=INT,
            verdict=TEXT,
            group_verdict=TEXT,
        )
        self.totals = self._table("totals", totals_schema, self._TOTAL_KEYS)
        self.verdicts = self._table("verdicts", verdicts_schema)

    @cached_property
    def _listed_items(self) -> DataFrame:
        primary_listings = primary_listing(
            self.tables["listings"], self.params.marketplace
        )
        return materialize(
            catalog_items(self.tables, self.params, NO_OWNER).join(
                primary_listings, "item_id"
            )
        )

    def source(self) -> DataFrame:
        period = self.params.period
        traffic = drop_null_keys(
            filter_by_period(self._stream("funnel_daily"), period), "listing_id"
        )
        stock = filter_snapshot(
            clean_stock(self._stream("stock_daily"), self.params.marketplace),
            period.end,
        )
        stock = stock.withColumn("rows_with_units", (F.col("qty") > 0).cast("long"))
        return traffic.unionByName(stock, allowMissingColumns=True).select(
            *self.totals.schema.names
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.fold(self._add_up(batch_df), self._add_up, batch_id)
        running_totals = self.totals.read()
        stock = aggregate_stock_levels(drop_null_keys(running_totals, "item_id"))
        traffic = drop_null_keys(running_totals, "listing_id").select(
            "listing_id", *COUNTERS
        )
        metrics = listed_metrics(
            self._listed_items, stock, traffic, self.params
        ).select(*VERDICT_INPUTS)
        self.verdicts.replace(item_verdicts(metrics, self.params), batch_id)

    def result(self) -> DataFrame:
        return self.verdicts.read()

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._TOTAL_KEYS).agg(
            *totals(*COUNTERS, "qty", "rows_with_units")
        )
