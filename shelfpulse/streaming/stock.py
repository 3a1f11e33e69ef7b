"""Track each item's latest stock level from snapshots that arrive split across batches and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.stock import clean_stock, latest_stock
from shelfpulse.params import ReportParams
from shelfpulse.sources.schemas import DATE, LONG, TEXT, columns
from shelfpulse.sources.tables import Tables
from shelfpulse.streaming.job import StreamJob

LEVEL_SCHEMA = columns(marketplace=TEXT, item_id=TEXT, dt=DATE, stock_qty=LONG)


class LatestStockStream(StreamJob):
    """Maintain one stock row per marketplace and item. This table is the only state and does not grow with history."""

    def __init__(
        self,
        tables: Tables,
        output: str,
        files_per_batch: int | None = None,
        min_stock: int = ReportParams.min_stock,
    ) -> None:
        super().__init__(tables, output, files_per_batch)
        self.min_stock = min_stock
        self.levels = self._table("levels", LEVEL_SCHEMA, ["marketplace", "item_id"])

    def source(self) -> DataFrame:
        stock = clean_stock(self._stream("stock_daily"))
        return stock.select(
            "marketplace", "item_id", "dt", F.col("qty").alias("stock_qty")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.levels.fold(latest_stock(batch_df), latest_stock, batch_id)

    def result(self) -> DataFrame:
        return self.levels.read().withColumn(
            "below_minimum", F.col("stock_qty") < self.min_stock
        )
