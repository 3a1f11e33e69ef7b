"""Commit log that lets a batch job resume after an interruption."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpulse.operators.joins import lookup_join, drop_null_keys
from shelfpulse.sources.schemas import LONG, extend_schema
from shelfpulse.sources.stores import VersionedTable


class Batch(NamedTuple):
    """A single batch attempt. A retry reuses the same ``number``, so it overwrites the previous attempt's output."""

    number: int
    attempt: int

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"batch": F.lit(self.number), "attempt": F.lit(self.attempt)}
        )


def with_batch_columns(schema: StructType) -> StructType:
    """Extend ``schema`` with the columns added by :meth:`Batch.stamp`."""
    return extend_schema(schema, batch=LONG, attempt=LONG)


class CommitLog:
    """Record which attempt completed each unit of work, such as a load or a report date.

    A job tags its rows with the batch columns, writes them, and commits the units last. Only rows from the committed
    attempt are visible, which hides interrupted and superseded attempts. If ``unit`` is empty, the log is append-only
    and no attempt supersedes another.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, unit: Sequence[str]
    ) -> None:
        self._table = VersionedTable(
            spark, path, extend_schema(schema, attempt=LONG), unit
        )

    def finished(self) -> DataFrame:
        return drop_null_keys(self._table.read(), "attempt")

    def begin(self) -> Batch:
        return Batch(self._table.latest_version() + 1, secrets.randbits(63))

    def commit(self, units: DataFrame, batch: Batch) -> None:
        write_fn = self._table.upsert if self._table.keys else self._table.append
        write_fn(batch.stamp(units), batch.number)

    def reopen(self, units: DataFrame) -> None:
        """Mark committed units as uncommitted before their rows are replaced."""
        self._table.upsert(units.withColumn("attempt", F.lit(None)))

    def committed(self, df: DataFrame, commits: DataFrame | None = None) -> DataFrame:
        """Filter ``df`` to committed rows and drop the batch columns.

        Pass an earlier result of :meth:`finished` as ``commits`` to filter against that version of the log.
        """
        commits = self.finished() if commits is None else commits
        committed_df = lookup_join(
            df, commits, [*self._table.keys, "attempt"], "left_semi", match_nulls=True
        )
        return committed_df.drop("batch", "attempt")
