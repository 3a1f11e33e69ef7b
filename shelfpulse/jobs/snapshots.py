"""Detect new and changed snapshots in a source, so that a daily run does not have to rewrite the full history.

A snapshot is fingerprinted by its row count and checksum, summed over its *pieces* (its rows within a single file).
These statistics are cached when a file is first read. Later runs therefore scan only new files to fingerprint every
snapshot, and then read the files containing changed snapshots. Files that were only moved or split differently are
read once and trigger no write. A DataFrame source requires a full scan to compute its checksums.

The cache describes source files rather than the store, so it can be saved or lost at any time without affecting results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.jobs.checksums import (
    INTACT,
    CHECKSUM_COLUMNS,
    compare_checksums,
    content,
)
from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.sources.stores import PartitionStats, VersionedTable
from shelfpulse.sources.tables import FILE_SCHEMA, SourceFiles
from shelfpulse.workspace import materialize

ADDED = "added"
REPLACED = "replaced"
UNCHANGED = "unchanged"
HELD_BACK = "held_back"
SNAPSHOT_KEY = ["marketplace", "dt"]

_FILE_COLUMNS = FILE_SCHEMA.names


def _filter_by_snapshots(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    return lookup_join(df, snapshots, SNAPSHOT_KEY, "left_semi", match_nulls=True)


class SnapshotSource:
    """One run's scan of a snapshot source with the given columns. ``stats_cache`` stores per-file statistics."""

    def __init__(
        self,
        source: DataFrame | SourceFiles,
        column_names: Sequence[str],
        stats_cache: VersionedTable,
    ) -> None:
        self._source, self._names = source, column_names
        if isinstance(source, SourceFiles):
            self._pieces = self._pieces_of_files(source, stats_cache)
        else:
            self._pieces = materialize(self._counted(source))

    def plan(self, stored_checksums: DataFrame, min_share: float = 0) -> DataFrame:
        """Compare each source snapshot with the store and return ``offered_rows``, ``previous_rows`` and ``action``."""
        action = (
            F.when(F.col("state") == INTACT, UNCHANGED)
            .when(F.col("written_rows") == 0, ADDED)
            .when(F.col("row_count") / F.col("written_rows") < min_share, HELD_BACK)
            .otherwise(REPLACED)
        )
        comparison = (
            compare_checksums(self._pieces, stored_checksums, SNAPSHOT_KEY)
            .filter("row_count > 0")
            .withColumn("action", action)
        )
        count_exprs = "row_count AS offered_rows", "written_rows AS previous_rows"
        return materialize(comparison.selectExpr(*SNAPSHOT_KEY, *count_exprs, "action"))

    def rows(self, snapshots: DataFrame) -> DataFrame:
        """Read the rows of the materialized ``snapshots``, pruning other files (or earlier days, for a DataFrame)."""
        if isinstance(self._source, SourceFiles):
            source_df = self._source.rows_near(
                _filter_by_snapshots(self._pieces, snapshots)
            )
        else:
            min_dt = snapshots.agg(F.min("dt")).first()[0]
            source_df = self._source.filter(
                F.col("dt").isNull() | (F.col("dt") >= min_dt)
            )
        return _filter_by_snapshots(source_df, broadcast_if_small(snapshots)).select(
            *self._names
        )

    def layout(self, snapshots: DataFrame) -> PartitionStats:
        """Return statistics on how the rows of ``snapshots`` were distributed across scan tasks."""
        return PartitionStats.from_counts(
            _filter_by_snapshots(self._pieces, snapshots), SNAPSHOT_KEY
        )

    def _counted(self, df: DataFrame, *group_columns: str) -> DataFrame:
        by_task = df.withColumn("task", F.spark_partition_id()).groupBy(
            *group_columns, *SNAPSHOT_KEY, "task"
        )
        return by_task.agg(*content(self._names))

    def _pieces_of_files(
        self, source: SourceFiles, stats_cache: VersionedTable
    ) -> DataFrame:
        """Cache and return per-file statistics. Empty files are cached with null statistics to avoid rereading them."""
        listing = materialize(source.listing)
        new_files = materialize(
            listing.join(stats_cache.read(), _FILE_COLUMNS, "left_anti")
        )
        if not new_files.isEmpty():
            stats_cache.append(
                new_files.join(
                    self._counted(source.rows_near(new_files), *_FILE_COLUMNS),
                    _FILE_COLUMNS,
                    "left",
                )
            )
        pieces = (
            stats_cache.read()
            .filter("row_count > 0")
            .join(listing, _FILE_COLUMNS, "left_semi")
        )
        return pieces.select(*_FILE_COLUMNS, *SNAPSHOT_KEY, "task", *CHECKSUM_COLUMNS)
