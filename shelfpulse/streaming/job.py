"""Base class for streaming jobs: checkpointing, versioned tables and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfpulse.sources.stores import VersionedTable
from shelfpulse.sources.tables import Tables


class StreamJob(ABC):
    """A streaming job that writes tables to a dedicated ``output`` folder and resumes from its checkpoint there.

    Every write is versioned by batch ID, and a batch reads the tables as they were before that version.
    Replaying a batch after a restart is therefore idempotent, and no rows are double-counted.
    """

    output_mode = "append"

    def __init__(
        self, tables: Tables, output: str, files_per_batch: int | None = None
    ) -> None:
        self.tables = tables
        self.output = output
        self._files_per_batch = files_per_batch

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch from :meth:`source` to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'; if omitted, process available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.source().writeStream.outputMode(self.output_mode).trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _stream(self, name: str) -> DataFrame:
        return self.tables.stream(name, self._files_per_batch)

    def _table(
        self, name: str, schema: StructType, keys: Sequence[str] = ()
    ) -> VersionedTable:
        return VersionedTable(self.tables.spark, f"{self.output}/{name}", schema, keys)
