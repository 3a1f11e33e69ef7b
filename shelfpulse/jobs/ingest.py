"""Ingest the raw funnel, stock and cost sources into partitioned tables, quarantining invalid rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpulse.functions.sums import total, totals
from shelfpulse.functions.text import clean_code
from shelfpulse.jobs import loads, repairs
from shelfpulse.jobs.checksums import CHECKSUM_TYPE, INTACT, compare_checksums, content
from shelfpulse.jobs.progress import Batch, CommitLog, with_batch_columns
from shelfpulse.jobs.snapshots import (
    ADDED,
    HELD_BACK,
    REPLACED,
    UNCHANGED,
    SnapshotSource,
)
from shelfpulse.jobs.stages import run_concurrently
from shelfpulse.operators.costs import COST_DAY_KEYS, latest_loads, filter_by_loads
from shelfpulse.operators.funnel import COUNTERS
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.tasks import repartition_by_keys
from shelfpulse.sources.frames import conform_to_schema, create_empty_df
from shelfpulse.sources.schemas import (
    AMOUNT,
    DATE,
    LONG,
    SCHEMAS,
    TEXT,
    TIMESTAMP,
    columns,
    extend_schema,
)
from shelfpulse.sources.stores import PartitionStats, PartitionedTable, VersionedTable
from shelfpulse.sources.tables import FILE_SCHEMA, SourceFiles
from shelfpulse.workspace import materialize

log = logging.getLogger(__name__)

STORED, REJECTED = "stored", "rejected"


def _missing_value_reason(*required_columns: str) -> Column:
    """Return a rejection reason naming the first required column that is null, or null if all are populated."""
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"missing {name}") for name in required_columns)
    )


def _restore_empty_partition_value(df: DataFrame, partition_column: str) -> DataFrame:
    """Restore '' partition values, which Spark reads back as null. Only safe if the column never stores nulls."""
    return df.fillna({partition_column: ""})


class _ValidatedStore:
    """A table (``status=stored``) and its quarantine (``status=rejected``), both populated by a single write.

    Each run writes to its own partitions, so an interrupted run leaves all existing rows readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source_name: str,
        by: Sequence[str],
        commit_log: CommitLog,
    ) -> None:
        schema = extend_schema(
            with_batch_columns(SCHEMAS[source_name]), reason=TEXT, status=TEXT
        )
        self._table = PartitionedTable(spark, path, schema, ["status", *by, "batch"])
        self._progress = commit_log

    def stored(self) -> DataFrame:
        return (
            self._committed().filter(F.col("status") == STORED).drop("status", "reason")
        )

    def rejected(self) -> DataFrame:
        return self._committed().filter(F.col("status") == REJECTED).drop("status")

    def _read(self, skip_unreadable: bool = False) -> DataFrame:
        return self._table.read(skip_unreadable)

    def _current(self, df: DataFrame, commits: DataFrame) -> DataFrame:
        """Drop rows superseded by a later run. ``df`` must include the batch columns."""
        raise NotImplementedError

    def _committed(
        self, commits: DataFrame | None = None, skip_unreadable: bool = False
    ) -> DataFrame:
        """Read committed rows. Both filters use one commit log version so a concurrent commit is never partly visible."""
        commits = self._progress.finished() if commits is None else commits
        return self._progress.committed(
            self._current(self._read(skip_unreadable), commits), commits
        )

    def _write(
        self, df: DataFrame, batch: Batch, partition_stats: PartitionStats
    ) -> DataFrame:
        """Write ``df``, quarantining rows with a non-null ``reason``, and return the written rows."""
        status = F.when(F.col("reason").isNull(), STORED).otherwise(REJECTED)
        self._table.load(batch.stamp(df).withColumn("status", status), partition_stats)
        return self._read().filter(
            (F.col("batch") == batch.number) & (F.col("attempt") == batch.attempt)
        )


class FunnelStore(_ValidatedStore):
    """Funnel rows partitioned by day. Writes are append-only, so late-arriving data never rewrites existing files."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        commit_log = CommitLog(
            spark, f"{output}/funnel_progress", loads.MANIFEST_SCHEMA, unit=()
        )
        super().__init__(spark, f"{output}/funnel", "funnel_daily", ["dt"], commit_log)

    def ingest(
        self,
        funnel: DataFrame | SourceFiles,
        only_new_rows: bool = False,
        strict: bool = False,
    ) -> None:
        """Append rows that have not been ingested yet; see :mod:`loads` for how they are detected.

        For a table passed as :meth:`Tables.files`, only new files are read. Set ``only_new_rows`` if the source never
        exports a row twice: everything except known files is then appended, even rows that match stored ones. Set
        ``strict`` if its exports overlap: any partial overlap with rows from removed files then fails the run.
        """
        if only_new_rows and strict:
            raise ValueError("only_new_rows and strict exclude each other")
        scan = loads.SourceScan(self._declared(funnel), self._progress.finished())
        self._take(scan, scan.new_rows(self._committed(), only_new_rows, strict))

    def correct(self, funnel: DataFrame | SourceFiles) -> None:
        """Replace every load present in ``funnel``, including its quarantined rows. Other loads are unaffected.

        The replacement is atomic for readers and does not rewrite existing files.
        """
        scan = loads.SourceScan(
            self._declared(funnel),
            create_empty_df(self._table.spark, loads.MANIFEST_SCHEMA),
        )
        self._take(
            scan,
            scan.new_rows(create_empty_df(self._table.spark, SCHEMAS["funnel_daily"])),
            corrects=True,
        )

    def audit(self) -> DataFrame:
        """Check each load's stored and quarantined rows against the manifest. Unreadable rows count as lost."""
        manifest = self._progress.finished()
        return repairs.audit_loads(
            self._committed(manifest, skip_unreadable=True).drop("status"), manifest
        )

    def repair(self, funnel: DataFrame | SourceFiles) -> DataFrame:
        """Restore corrupted loads from ``funnel`` and return ``loaded_at`` and ``row_count`` for each rewritten load.

        No new data is ingested. Fails without making changes if the source no longer matches a load as first stored.
        """
        manifest = self._progress.finished()
        plan = repairs.RepairPlan(
            self._committed(manifest, skip_unreadable=True).drop("status", "reason"),
            manifest,
        )
        if not plan.loads.isEmpty():
            source_df = plan.rows(self._declared(funnel))
            batch = self._progress.begin()
            written_df = self._write(
                self._judged(source_df), batch, PartitionStats.of(source_df, ["dt"])
            )
            self._progress.commit(plan.receipts(written_df), batch)
        return plan.loads.drop("checksum")

    def expired_folders(self) -> DataFrame:
        """List each ``folder`` that is no longer read after a correction or repair, with its ``dt`` and ``bytes``."""
        superseded = loads.find_superseded_partitions(self._progress.finished())
        expired = lookup_join(
            self._table.files(),
            superseded,
            loads.PARTITION_KEY,
            "left_semi",
            match_nulls=True,
        )
        return expired.groupBy("folder", "dt").agg(*totals("bytes"))

    @staticmethod
    def _declared(funnel: DataFrame | SourceFiles) -> DataFrame | SourceFiles:
        """Conform DataFrame input to the declared schema, since checksums depend on column order and types."""
        return (
            conform_to_schema(funnel, SCHEMAS["funnel_daily"], "funnel_daily")
            if isinstance(funnel, DataFrame)
            else funnel
        )

    @staticmethod
    def _judged(df: DataFrame) -> DataFrame:
        return df.withColumn("reason", _missing_value_reason("dt", "listing_id"))

    def _take(
        self, scan: loads.SourceScan, df: DataFrame | None, corrects: bool = False
    ) -> None:
        if df is None:
            return
        batch = self._progress.begin()
        written_df = self._write(
            self._judged(df), batch, PartitionStats.from_counts(scan.counts, ["dt"])
        )
        self._progress.commit(scan.receipts(written_df, corrects), batch)

    def _current(self, df: DataFrame, commits: DataFrame) -> DataFrame:
        return loads.get_current_rows(df, commits)

    def summary(self) -> DataFrame:
        """Return daily stored and rejected row counts, plus traffic totals and the latest load time of stored rows."""
        is_valid = F.col("reason").isNull()
        return (
            self._committed()
            .groupBy("dt")
            .agg(
                F.count_if(is_valid).alias("stored_rows"),
                F.count("reason").alias("rejected_rows"),
                *totals(*COUNTERS, where=is_valid),
                F.max(F.when(is_valid, F.col("loaded_at"))).alias("last_loaded_at"),
            )
        )


class StockStore(_ValidatedStore):
    """Stock snapshots partitioned by marketplace and day, with normalized item IDs and sizes."""

    _UNIT = columns(marketplace=TEXT, dt=DATE)
    _SOURCE = SCHEMAS["stock_daily"]

    def __init__(self, spark: SparkSession, output: str) -> None:
        checksum_schema = extend_schema(
            self._UNIT, row_count=LONG, checksum=CHECKSUM_TYPE
        )
        commit_log = CommitLog(
            spark,
            f"{output}/stock_progress",
            extend_schema(checksum_schema, batch=LONG),
            self._UNIT.names,
        )
        super().__init__(
            spark, f"{output}/stock", "stock_daily", self._UNIT.names, commit_log
        )
        file_stats_schema = extend_schema(
            StructType([*FILE_SCHEMA, *checksum_schema]), task=LONG
        )
        self._notes = VersionedTable(
            spark, f"{output}/stock_source_files", file_stats_schema
        )

    def ingest(self, stock: DataFrame) -> None:
        """Replace the snapshots present in ``stock``, including their rejected rows. Other snapshots are unaffected."""
        cleaned_df = self._cleaned(
            conform_to_schema(stock, self._SOURCE, "stock_daily")
        )
        self._replace(cleaned_df, PartitionStats.of(cleaned_df, self._UNIT.names))

    def refresh(
        self, stock: DataFrame | SourceFiles, min_share: float = 0
    ) -> DataFrame:
        """Like :meth:`ingest`, but write only new or changed snapshots; see :mod:`snapshots`.

        A snapshot that has shrunk below ``min_share`` of its stored row count is held back, e.g. when the source is
        partway through purging an old day. Returns one row per source snapshot with ``offered_rows``,
        ``previous_rows`` and the ``action`` taken: added, replaced, unchanged or held_back.
        """
        if not 0 <= min_share <= 1:
            raise ValueError("min_share must be between 0 and 1")
        source = self._source(stock)
        plan = source.plan(self._progress.finished(), min_share)
        action_counts = dict(plan.groupBy("action").count().collect())
        if HELD_BACK in action_counts:
            log.warning(
                "%d stock snapshots have shrunk in the source, and were held back",
                action_counts[HELD_BACK],
            )
        if ADDED in action_counts or REPLACED in action_counts:
            changed_keys = plan.filter(F.col("action").isin(ADDED, REPLACED)).select(
                *self._UNIT.names
            )
            self._replace(source.rows(changed_keys), source.layout(changed_keys))
        return plan

    def audit(self) -> DataFrame:
        """Check each snapshot's stored and quarantined rows against the commit log. Unreadable rows count as lost."""
        commits = self._progress.finished()
        snapshot_key = self._UNIT.names
        actual = (
            self._committed(commits, skip_unreadable=True)
            .groupBy(*snapshot_key)
            .agg(*content(self._SOURCE.names))
        )
        count_exprs = "written_rows", "row_count AS held_rows"
        return compare_checksums(actual, commits, snapshot_key).selectExpr(
            *snapshot_key, *count_exprs, "state"
        )

    def repair(self, stock: DataFrame | SourceFiles) -> DataFrame:
        """Restore corrupted snapshots from ``stock`` and return their pre-repair :meth:`audit` results.

        No new data is ingested. Fails without making changes if the source no longer matches a snapshot as committed.
        """
        corrupted = materialize(self.audit().filter(F.col("state") != INTACT))
        if not corrupted.isEmpty():
            source = self._source(stock)
            corrupted_keys = corrupted.select(*self._UNIT.names)
            unchanged = source.plan(self._progress.finished()).filter(
                F.col("action") == UNCHANGED
            )
            if missing := lookup_join(
                corrupted_keys,
                unchanged,
                corrupted_keys.columns,
                "left_anti",
                match_nulls=True,
            ).first():
                raise repairs.RepairError(
                    f"the source lacks the stored {missing.marketplace} snapshot of {missing.dt}"
                )
            self._replace(source.rows(corrupted_keys), source.layout(corrupted_keys))
        return corrupted

    @staticmethod
    def _cleaned(stock: DataFrame) -> DataFrame:
        return stock.withColumns(
            {"item_id": clean_code("item_id"), "size": clean_code("size")}
        )

    def _source(self, stock: DataFrame | SourceFiles) -> SnapshotSource:
        """Build a snapshot source from normalized rows, so its checksums are comparable with the stored ones."""
        if isinstance(stock, SourceFiles):
            stock = replace(stock, rows=self._cleaned(stock.rows))
        else:
            stock = self._cleaned(conform_to_schema(stock, self._SOURCE, "stock_daily"))
        return SnapshotSource(stock, self._SOURCE.names, self._notes)

    def _replace(self, cleaned_df: DataFrame, partition_stats: PartitionStats) -> None:
        batch = self._progress.begin()
        reason = F.coalesce(
            _missing_value_reason("dt", "item_id"),
            F.when(F.col("item_id") == "", "empty item_id"),
        )
        written_df = self._write(
            cleaned_df.withColumn("reason", reason), batch, partition_stats
        )
        self._progress.commit(
            written_df.groupBy(*self._UNIT.names).agg(*content(self._SOURCE.names)),
            batch,
        )

    def _read(self, skip_unreadable: bool = False) -> DataFrame:
        return _restore_empty_partition_value(
            super()._read(skip_unreadable), "marketplace"
        )

    def _current(self, df: DataFrame, commits: DataFrame) -> DataFrame:
        """Prune superseded partitions without reading them, using a list of one hash per marketplace and day."""
        partition_hash = F.xxhash64(*self._UNIT.names, "batch")
        return df.filter(
            F.array_contains(
                commits.agg(F.collect_list(partition_hash)).scalar(), partition_hash
            )
        )

    def expired_folders(self) -> DataFrame:
        """List each ``folder`` superseded by a reload or orphaned by a failed load, with its snapshot and ``bytes``.

        These folders are never scanned, but add file listing overhead to every read until a retention job deletes
        them. Folders of a load that may still be running are excluded.
        """
        next_batch_number = self._progress.begin().number
        files = _restore_empty_partition_value(
            self._table.files(), "marketplace"
        ).filter(F.col("batch") < next_batch_number)
        join_keys = [*self._UNIT.names, "batch"]
        expired = lookup_join(
            files,
            self._progress.finished().select(*join_keys),
            join_keys,
            "left_anti",
            match_nulls=True,
        )
        return expired.groupBy("folder", *self._UNIT.names).agg(*totals("bytes"))

    def summary(self) -> DataFrame:
        """Summarize stored and rejected rows per snapshot; ``days_since_previous`` > 1 indicates a missing snapshot."""
        snapshot_key = self._UNIT.names
        row_count = self._progress.finished().agg(total("row_count")).first()[0]
        stored = (
            repartition_by_keys(self.stored(), row_count, *snapshot_key, "item_id")
            .groupBy(*snapshot_key)
            .agg(
                F.count("*").alias("stored_rows"),
                F.count_distinct("item_id").alias("item_count"),
                total("qty").alias("total_qty"),
            )
        )
        rejected = self.rejected().select(
            *snapshot_key, F.lit(1).alias("rejected_rows")
        )
        previous_dt = F.lag("dt").over(Window.partitionBy("marketplace").orderBy("dt"))
        return (
            stored.unionByName(rejected, allowMissingColumns=True)
            .groupBy(*snapshot_key)
            .agg(*totals("stored_rows", "rejected_rows", "item_count", "total_qty"))
            .withColumn("days_since_previous", F.datediff("dt", previous_dt))
        )


class CostStore:
    """Full cost history partitioned by day and partner, built from a source that only retains recent days."""

    _SCHEMA = columns(
        partner=TEXT,
        dt=DATE,
        item_id=TEXT,
        cost_gross=AMOUNT,
        cost_net=AMOUNT,
        loaded_at=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, output: str) -> None:
        quarantine_schema = extend_schema(self._SCHEMA, reason=TEXT, load=TEXT)
        self._table = PartitionedTable(
            spark, f"{output}/costs", self._SCHEMA, ["dt", "partner"]
        )
        self._quarantine = PartitionedTable(
            spark, f"{output}/costs_quarantine", quarantine_schema, ["load"]
        )

    def ingest(self, costs: DataFrame) -> None:
        """Overwrite each (day, partner) partition for which ``costs`` has a newer load or more rows of the same load.

        Each partition records which load it came from, so an interrupted run resumes automatically when rerun.
        """
        load_version = F.struct("loaded_at", "row_count")
        overlap_df = self.stored().filter(
            F.col("dt") >= costs.agg(F.min("dt")).scalar()
        )
        stored_loads = latest_loads(overlap_df).select(
            *COST_DAY_KEYS, load_version.alias("stored_load")
        )
        newer_loads = lookup_join(
            latest_loads(costs),
            stored_loads,
            COST_DAY_KEYS,
            "left_anti",
            where=F.col("stored_load") >= load_version,
        )
        load_name = F.translate(F.col("loaded_at").cast("string"), " -:", "T")
        rejected_df = costs.withColumns(
            {"reason": _missing_value_reason(*COST_DAY_KEYS), "load": load_name}
        ).filter("reason IS NOT NULL")
        run_concurrently(
            costs.sparkSession,
            lambda: self._table.load(
                filter_by_loads(costs, newer_loads),
                PartitionStats.of(costs, COST_DAY_KEYS),
            ),
            lambda: self._quarantine.replace_partitions(rejected_df),
        )

    def stored(self) -> DataFrame:
        return _restore_empty_partition_value(self._table.read(), "partner")

    def rejected(self) -> DataFrame:
        return self._quarantine.read().drop("load")
