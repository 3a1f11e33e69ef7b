"""Parquet tables that let jobs retry writes after a restart without losing or duplicating rows.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpulse.functions.sums import coalesce_zero, total, totals
from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.operators.tasks import fits_one_task, repartition_by_range
from shelfpulse.sources import filesystem
from shelfpulse.sources.frames import conform_to_schema, create_empty_df
from shelfpulse.sources.schemas import LONG, TEXT, extend_schema
from shelfpulse.workspace import materialize

MIN_ROWS_PER_FILE = 50_000

_VERSION = "_version"
_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
_VERSION_FOLDER_PATTERN = re.compile(
    r"v(?P<number>[0-9]+)-(?P<kind>whole|changes|since(?P<first>[0-9]+))-[0-9a-f]+"
)


class _Version(NamedTuple):
    """A directory covering versions ``first`` through ``number``, inclusive."""

    number: int
    first: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores each write in a new directory, committed by Spark's ``_SUCCESS`` marker.

    A failed write leaves the table unchanged. Streams pass their batch ID as ``version`` to make writes
    idempotent: a batch replayed after a restart supersedes its previous attempt.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    compact_after: int = 16

    def __post_init__(self) -> None:
        if self.compact_after < 2:
            raise ValueError("compact_after must be at least 2")

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        versions = self._live_versions()
        return versions[0].number if versions else -1

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``matching`` filters the table with a null-safe semi join, and its columns must be immutable for each key.
        The join runs before deduplication, so a small batch does not shuffle the whole table.
        """
        versions = self._live_versions(before)
        df = self._scan(versions)
        if versions and matching is not None:
            join_keys_df = broadcast_if_small(materialize(matching.distinct()))
            df = lookup_join(
                df, join_keys_df, join_keys_df.columns, "left_semi", match_nulls=True
            )
        return (
            self._newest_per_key(df)
            if self.keys and len(versions) > 1
            else df.drop(_VERSION)
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, self._number(version), "whole")

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to a table without keys.

        Tiered compaction merges every ``compact_after`` directories of one tier into a single directory of the next,
        so read and write amplification grow only logarithmically with the number of appends.
        """
        version_no, span = self._number(version), 1
        while (version_no + 1) % (span * self.compact_after) == 0:
            span *= self.compact_after
        start_version = version_no + 1 - span
        to_compact = [
            v
            for v in self._live_versions(before=version_no)
            if v.first >= start_version
        ]
        kind = f"since{to_compact[-1].first:08d}" if to_compact else "changes"
        self._write(
            self._scan(to_compact).unionByName(self._stamped(rows, version_no)),
            version_no,
            kind,
        )

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Upsert ``updates_df`` by key. Only the updates are written, except during periodic compaction."""
        version_no = self._number(version)
        prior_versions = self._live_versions(before=version_no)
        should_compact = len(prior_versions) >= self.compact_after
        if should_compact:
            updates_df = self._newest_per_key(
                self._scan(prior_versions).unionByName(
                    self._stamped(updates_df, version_no)
                )
            )
        self._write(updates_df, version_no, "whole" if should_compact else "changes")

    def fold(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Merge ``updates_df`` (one row per key) with the matching stored rows using ``merge_fn``, then upsert."""
        if self._live_versions(before=version):
            updates_df = materialize(updates_df)
            existing_df = self.read(
                before=version, matching=updates_df.select(*self.keys)
            )
            updates_df = merge_fn(existing_df.unionByName(updates_df))
        self.upsert(updates_df, version)

    def expired_folders(self) -> list[str]:
        """List directories that a retention job can delete without affecting reads or a replay of the last write."""
        retained = self._live_versions(before=self.latest_version())
        return [
            old.path
            for old in self._folders()
            if any(new.first <= old.number < new.number for new in retained)
        ]

    def _number(self, version: int | None) -> int:
        return self.latest_version() + 1 if version is None else version

    def _folders(self) -> list[_Version]:
        versions = []
        for match in filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                filesystem.list_child_names(self.spark, self.path),
            ),
        ):
            start_version = (
                0
                if match["kind"] == "whole"
                else int(match["first"] or match["number"])
            )
            versions.append(
                _Version(int(match["number"]), start_version, f"{self.path}/{match[0]}")
            )
        return sorted(versions, reverse=True)

    def _live_versions(self, before: int | None = None) -> list[_Version]:
        """Return the committed directories that together cover each version exactly once, latest first."""
        live_versions = []
        for version in self._folders():
            in_range = before is None or version.number < before
            if in_range and filesystem.exists(self.spark, f"{version.path}/_SUCCESS"):
                live_versions.append(version)
                before = version.first
        return live_versions

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        schema = extend_schema(self.schema, **{_VERSION: LONG})
        if not versions:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        values = F.struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        latest_df = rows.groupBy(*self.keys).agg(
            F.max_by(values, _VERSION).alias("_row")
        )
        return latest_df.select(*self.keys, "_row.*").select(*self.schema.names)

    def _stamped(self, rows: DataFrame, version_no: int) -> DataFrame:
        return conform_to_schema(rows, self.schema, self.path).withColumn(
            _VERSION, F.lit(version_no).cast("bigint")
        )

    def _write(self, rows: DataFrame, version_no: int, kind: str) -> None:
        """Write a version directory, named with its attempt number so readers pick the latest committed attempt."""
        attempt = sum(version.number == version_no for version in self._folders())
        version_path = (
            f"{self.path}/v{version_no:08d}-{kind}-{attempt:04x}{uuid.uuid4().hex[:8]}"
        )
        writer = self._stamped(rows, version_no).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(version_path)


class PartitionStats(NamedTuple):
    """Distribution of a load across tasks: total rows, maximum rows per task and expected output file count."""

    row_count: int
    fullest_task: int
    files: int

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, partition_by: Sequence[str]
    ) -> PartitionStats:
        """Aggregate statistics from a DataFrame with ``task``, ``row_count`` and the partition columns."""
        per_file_df = counts_df.groupBy(*partition_by, "task").agg(*totals("row_count"))
        per_task_df = per_file_df.groupBy("task").agg(
            *totals("row_count"), F.count("*").alias("files")
        )
        return cls(
            *per_task_df.agg(
                total("row_count"), coalesce_zero(F.max("row_count")), total("files")
            ).first()
        )

    @classmethod
    def of(cls, rows: DataFrame, partition_by: Sequence[str]) -> PartitionStats:
        """Compute statistics for ``rows``, reading only the partition columns."""
        counts_df = rows.select(
            *partition_by,
            F.spark_partition_id().alias("task"),
            F.lit(1).alias("row_count"),
        )
        return cls.from_counts(counts_df, partition_by)

    @property
    def is_scattered(self) -> bool:
        return self.row_count < MIN_ROWS_PER_FILE * max(self.files, 1)


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table written with dynamic partition overwrite."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]

    def read(self, ignore_corrupt_files: bool = False) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        options = {"ignoreCorruptFiles": "true"} if ignore_corrupt_files else {}
        return self.spark.read.load(
            self.path, "parquet", self.schema, **options
        ).select(*self.schema.names)

    def files(self) -> DataFrame:
        """List each file's partition values, ``folder`` and size in ``bytes`` without reading its contents."""
        partition_fields = [self.schema[name] for name in self.partition_by]
        if not filesystem.exists(self.spark, self.path):
            return create_empty_df(
                self.spark,
                extend_schema(StructType(partition_fields), folder=TEXT, bytes=LONG),
            )
        files_df = self.spark.read.load(
            self.path,
            "binaryFile",
            StructType([*StructType.fromDDL(_BINARY_FILE_DDL), *partition_fields]),
        )
        folder = F.regexp_replace("path", "/[^/]*$", "").alias("folder")
        return files_df.select(
            *self.partition_by, folder, F.col("length").alias("bytes")
        )

    def replace_partitions(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the partitions present in ``rows``.

        Rebalancing writes one file per small partition and splits large partitions across tasks.
        """
        rows = conform_to_schema(rows, self.schema, self.path)
        if rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def load(self, rows: DataFrame, stats: PartitionStats) -> None:
        """Overwrite partitions with :meth:`replace_partitions`, shuffling only if ``stats`` shows it is needed.

        Loads that would produce small files are shuffled. So are loads with oversized tasks, because each task sorts
        all its rows by the partition columns before writing, even if they are already in order.
        """
        if fits_one_task(stats.fullest_task):
            self.replace_partitions(rows, stats.is_scattered)
        else:
            rows = conform_to_schema(rows, self.schema, self.path)
            self.replace_partitions(
                repartition_by_range(rows, stats.row_count, *self.partition_by),
                rebalance=False,
            )


def is_scattered(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether writing ``rows`` without a shuffle would produce small files. Reads only the partition columns.

    Large loads are usually already clustered by day, in which case no shuffle is needed.
    """
    return PartitionStats.of(rows, partition_by).is_scattered
