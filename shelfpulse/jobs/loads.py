"""Detect new rows in an additive source whose loads may be split across files, extended, moved or redelivered.

Duplicate rows are valid and additive, so row values alone cannot show whether a row was already ingested. A *piece* is
the rows of one load (one ``loaded_at``) within one file, identified by a content fingerprint. Previously processed
files are skipped without being read. A piece that appears in a new file after its original file was removed is treated
as moved and is not ingested again. Identical pieces that coexist in the source are all ingested.

All other pieces are *fresh*. They are appended, unless the load has stored rows that no known piece in the source
accounts for. In that case they may be the same rows split across files differently, so the two sets are compared.
Fresh rows are treated as:

* an increment to the load, if there is no overlap;
* a redelivery, if they include all the unaccounted rows, in which case only the remainder is new;
* an increment with some duplicates, if they come from files, at most half overlap, and they contain no complete
  earlier piece.

Any other overlap could be either an increment or a correction, and raises an error. For a DataFrame source, all rows
are fresh.

A *correction* is a run that the caller declares to contain complete loads. It supersedes all earlier rows and pieces of
those loads. A superseded piece that is absent from the correction is *withdrawn* and is ignored if it reappears.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.sums import coalesce_zero, total, totals
from shelfpulse.jobs.checksums import CHECKSUM_TYPE, CHECKSUM_COLUMNS, content, row_hash
from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.sources.frames import create_empty_df
from shelfpulse.sources.schemas import DATE, BOOLEAN, LONG, TIMESTAMP, extend_schema
from shelfpulse.sources.tables import FILE_SCHEMA, SourceFiles
from shelfpulse.workspace import materialize

log = logging.getLogger(__name__)

# Each entry describes a processed piece, an empty file, or (if path is null) the rows a run wrote for a load and day.
MANIFEST_SCHEMA = extend_schema(
    FILE_SCHEMA,
    loaded_at=TIMESTAMP,
    dt=DATE,
    row_count=LONG,
    checksum=CHECKSUM_TYPE,
    least_hash=LONG,
    greatest_hash=LONG,
    fresh=BOOLEAN,
    corrects=BOOLEAN,
    batch=LONG,
)
FILE_LOAD_KEY = ["path", "loaded_at"]
PARTITION_KEY = ["dt", "batch"]

_FILE_COLUMNS = FILE_SCHEMA.names
_CONTENT_KEY = ["loaded_at", *CHECKSUM_COLUMNS]


class AmbiguousLoadError(ValueError):
    """Raised when incoming rows partially overlap a stored load and could be either new or redelivered."""


def _fingerprint_aggs(column_names: list[str]) -> list[Column]:
    """Return order-independent fingerprint aggregates. The min and max hashes identify rows any superset must contain."""
    return [
        *content(column_names),
        F.min(row_hash(column_names)).alias("least_hash"),
        F.max(row_hash(column_names)).alias("greatest_hash"),
    ]


def _merged_fingerprint_aggs() -> list[Column]:
    return [
        *totals(*CHECKSUM_COLUMNS),
        F.min("least_hash").alias("least_hash"),
        F.max("greatest_hash").alias("greatest_hash"),
    ]


def join_loads(df: DataFrame, loads: DataFrame, how: str = "left_semi") -> DataFrame:
    return lookup_join(
        df, broadcast_if_small(loads), "loaded_at", how, match_nulls=True
    )


def drop_superseded_rows(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Drop rows whose load was corrected in a later ``batch``. ``df`` may contain stored rows or manifest entries."""
    corrections = manifest.filter("corrects")
    if corrections.isEmpty():
        return df
    latest_corrections = corrections.groupBy("loaded_at").agg(
        F.max("batch").alias("corrected_in")
    )
    is_superseded = F.coalesce("batch", F.lit(-1)) < F.col("corrected_in")
    return lookup_join(
        df,
        broadcast_if_small(latest_corrections),
        "loaded_at",
        "left_anti",
        match_nulls=True,
        where=is_superseded,
    )


def find_superseded_partitions(manifest: DataFrame) -> DataFrame:
    """Return the ``dt`` and ``batch`` of each partition whose loads have all been corrected by later runs."""
    write_entries = manifest.filter("path IS NULL")
    return write_entries.select(*PARTITION_KEY).subtract(
        drop_superseded_rows(write_entries, manifest).select(*PARTITION_KEY)
    )


def get_current_rows(stored_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Apply :func:`drop_superseded_rows`, first pruning fully superseded partitions by hash so they are not read."""
    if manifest.filter("corrects").isEmpty():
        return stored_df
    superseded_hashes = (
        find_superseded_partitions(manifest)
        .agg(F.collect_list(F.xxhash64(*PARTITION_KEY)))
        .scalar()
    )
    return drop_superseded_rows(
        stored_df.filter(
            ~F.array_contains(superseded_hashes, F.xxhash64(*PARTITION_KEY))
        ),
        manifest,
    )


def build_manifest_entries(
    written_df: DataFrame, column_names: list[str], corrects: bool
) -> DataFrame:
    """Build one manifest entry per load and day in ``written_df``."""
    return written_df.groupBy("loaded_at", "dt").agg(
        *_fingerprint_aggs(column_names), F.lit(corrects).alias("corrects")
    )


class SourceScan:
    """One run's incremental scan of a source. ``counts`` holds statistics from a single pass over the unread rows."""

    def __init__(self, source: DataFrame | SourceFiles, manifest: DataFrame) -> None:
        self._all_receipts = manifest
        self._is_first = manifest.isEmpty()
        self._receipts = (
            manifest if self._is_first else drop_superseded_rows(manifest, manifest)
        )
        if isinstance(source, SourceFiles):
            self._files = source
            self._listing = source.listing
            self._rows = (
                source.rows
                if self._is_first
                else source.rows_near(self._unread(source.listing))
            )
        else:
            self._files = None
            self._listing = create_empty_df(source.sparkSession, FILE_SCHEMA)
            self._rows = source.withColumns(
                {field.name: F.lit(None).cast(field.dataType) for field in FILE_SCHEMA}
            )
        self._names = self._rows.drop(*_FILE_COLUMNS).columns
        by_task = self._rows.withColumn("task", F.spark_partition_id()).groupBy(
            *_FILE_COLUMNS, "loaded_at", "dt", "task"
        )
        self.counts = materialize(by_task.agg(*_fingerprint_aggs(self._names)))
        self._pieces = self._new_pieces()

    def new_rows(
        self, stored_df: DataFrame, only_new_rows: bool = False, strict: bool = False
    ) -> DataFrame | None:
        """Return the rows to append to ``stored_df``, or None if there are no new rows or pieces to record.

        With ``only_new_rows``, all fresh pieces are assumed to be new and the overlap check is skipped. With
        ``strict``, any partial overlap with the unaccounted rows raises an error, however small.
        """
        if self._is_first:
            return None if self.counts.isEmpty() else self._rows.drop(*_FILE_COLUMNS)
        if self._pieces.isEmpty():
            return None
        overlap_candidates = self._doubtful_loads().filter(F.lit(not only_new_rows))
        pieces_to_append = join_loads(
            self._pieces.filter("fresh"), overlap_candidates, "left_anti"
        )
        changed_loads = overlap_candidates.filter("NOT same")
        has_changes = not changed_loads.isEmpty()
        if self._files is None and not has_changes and pieces_to_append.isEmpty():
            return None
        scanned_keys = self.counts.select(*FILE_LOAD_KEY).distinct()
        excluded_keys = materialize(
            lookup_join(
                scanned_keys,
                pieces_to_append,
                FILE_LOAD_KEY,
                "left_anti",
                match_nulls=True,
            )
        )
        new_df = lookup_join(
            self._rows_near(pieces_to_append),
            broadcast_if_small(excluded_keys),
            FILE_LOAD_KEY,
            "left_anti",
            match_nulls=True,
        )
        new_df = new_df.drop(*_FILE_COLUMNS)
        return (
            new_df.unionByName(self._surplus(stored_df, changed_loads, strict))
            if has_changes
            else new_df
        )

    def receipts(self, written_df: DataFrame, corrects: bool = False) -> DataFrame:
        """Build the manifest entries for the files read and rows written. ``corrects`` marks a correction run."""
        read_entries = self._pieces.filter("path IS NOT NULL").join(
            self._unread(self._listing), _FILE_COLUMNS, "full"
        )
        return read_entries.unionByName(
            build_manifest_entries(written_df, self._names, corrects),
            allowMissingColumns=True,
        )

    def _unread(self, files: DataFrame) -> DataFrame:
        return files.join(
            self._all_receipts.select(*_FILE_COLUMNS), _FILE_COLUMNS, "left_anti"
        )

    def _not_withdrawn(self, pieces: DataFrame) -> DataFrame:
        if self._receipts is self._all_receipts:
            return pieces
        all_keys, current_keys = (
            manifest.filter("path IS NOT NULL").select(*_CONTENT_KEY)
            for manifest in (self._all_receipts, self._receipts)
        )
        return lookup_join(
            pieces,
            all_keys.subtract(current_keys),
            _CONTENT_KEY,
            "left_anti",
            match_nulls=True,
        )

    def _rows_near(self, pieces: DataFrame) -> DataFrame:
        """Return the scanned rows from the files in ``pieces``. Rows from other files may also be included."""
        return (
            self._rows
            if self._files is None
            else SourceFiles(self._listing, self._rows).rows_near(pieces)
        )

    def _remaining_pieces(self) -> DataFrame:
        """Return previously processed pieces whose files are still present in the source."""
        return self._receipts.filter("row_count > 0").join(
            self._listing, _FILE_COLUMNS, "left_semi"
        )

    def _pieces_in_source(self) -> DataFrame:
        remaining = self._remaining_pieces().withColumn("fresh", F.lit(False))
        return self._pieces.unionByName(remaining.select(*self._pieces.columns))

    def _new_pieces(self) -> DataFrame:
        """Return the pieces in unread files. For each removed piece, one identical copy counts as moved, not fresh."""
        pieces = self.counts.groupBy(*_FILE_COLUMNS, "loaded_at").agg(
            *_merged_fingerprint_aggs()
        )
        if self._is_first or self._files is None:
            return pieces.withColumn("fresh", F.lit(True))
        ingested_keys = self._receipts.filter("fresh").select(*_CONTENT_KEY)
        removed_counts = (
            ingested_keys.exceptAll(self._remaining_pieces().select(*_CONTENT_KEY))
            .groupBy(*_CONTENT_KEY)
            .count()
        )
        copy_number = F.row_number().over(
            Window.partitionBy(*_CONTENT_KEY).orderBy("path")
        )
        matched = lookup_join(
            self._not_withdrawn(self._unread(pieces)),
            removed_counts,
            _CONTENT_KEY,
            match_nulls=True,
        )
        return materialize(
            matched.withColumn("fresh", copy_number > coalesce_zero("count")).drop(
                "count"
            )
        )

    def _doubtful_loads(self) -> DataFrame:
        """Return loads whose fresh pieces may duplicate stored rows. ``same`` flags matching counts and checksums."""
        source_stats = (
            self._pieces_in_source()
            .groupBy("loaded_at")
            .agg(
                F.struct(*totals(*CHECKSUM_COLUMNS)).alias("offered"),
                total("row_count", ~F.col("fresh")).alias("known_rows"),
            )
        )
        write_entries = self._receipts.filter("path IS NULL")
        stored_stats = write_entries.groupBy("loaded_at").agg(
            F.struct(*totals(*CHECKSUM_COLUMNS)).alias("stored")
        )
        joined = lookup_join(
            source_stats, stored_stats, "loaded_at", "inner", match_nulls=True
        )
        overlap_candidates = joined.filter(
            "known_rows < least(offered.row_count, stored.row_count)"
        )
        return materialize(
            overlap_candidates.selectExpr("loaded_at", "offered = stored AS same")
        )

    def _compared(self, stored_df: DataFrame, loads: DataFrame) -> DataFrame:
        """Count the ``fresh``, stored but ``unaccounted``, and ``shared`` copies of each distinct row in ``loads``."""
        pieces = materialize(join_loads(self._pieces_in_source(), loads))
        source_df = self._rows if self._files is None else self._files.rows_near(pieces)
        source_df = lookup_join(
            source_df,
            broadcast_if_small(pieces.select(*FILE_LOAD_KEY, "fresh")),
            FILE_LOAD_KEY,
            "inner",
            match_nulls=True,
        )
        source_counts = source_df.selectExpr(
            *self._names, "int(fresh) AS fresh", "int(fresh) - 1 AS unaccounted"
        )
        combined = source_counts.unionByName(
            join_loads(stored_df, loads).selectExpr(
                *self._names, "0 AS fresh", "1 AS unaccounted"
            )
        )
        unaccounted = F.greatest(total("unaccounted"), F.lit(0)).alias("unaccounted")
        row_counts = combined.groupBy(*self._names).agg(*totals("fresh"), unaccounted)
        return materialize(
            row_counts.withColumn("shared", F.least("fresh", "unaccounted"))
        )

    def _holding_earlier_pieces(
        self, row_counts: DataFrame, overlaps: DataFrame
    ) -> DataFrame:
        """Return loads whose overlap is at least as large as an earlier piece and includes its min and max hashes."""
        shared_hashes = row_counts.filter("shared > 0").select(
            "loaded_at", row_hash(self._names)
        )
        pieces = self._receipts.groupBy(*FILE_LOAD_KEY, "batch").agg(
            *_merged_fingerprint_aggs()
        )
        pieces = lookup_join(
            pieces,
            overlaps.select("loaded_at", "shared"),
            "loaded_at",
            "inner",
            match_nulls=True,
        )
        for hash_column in ("least_hash", "greatest_hash"):
            join_keys = ["loaded_at", hash_column]
            pieces = lookup_join(
                pieces,
                shared_hashes.toDF(*join_keys),
                join_keys,
                "left_semi",
                match_nulls=True,
            )
        return pieces.filter("row_count <= shared").select("loaded_at")

    def _surplus(
        self, stored_df: DataFrame, loads: DataFrame, strict: bool
    ) -> DataFrame:
        """Return the fresh rows of ``loads``, excluding redelivered rows."""
        row_counts = self._compared(stored_df, loads)
        load_totals = row_counts.groupBy("loaded_at").agg(
            *totals("fresh", "unaccounted", "shared")
        )
        load_totals = materialize(
            load_totals.withColumn("again", F.expr("shared = unaccounted"))
        )
        overlaps = load_totals.filter("shared > 0 AND NOT again")
        if first_overlap := overlaps.first():
            if self._files is not None and not strict:
                mostly_shared = overlaps.filter("2 * shared > fresh").select(
                    "loaded_at"
                )
                overlaps = mostly_shared.union(
                    self._holding_earlier_pieces(row_counts, overlaps)
                )
            if ambiguous_load := overlaps.first():
                raise AmbiguousLoadError(
                    f"the load of {ambiguous_load.loaded_at} partly repeats stored rows; "
                    "offer it whole, as only new rows, or as a correction"
                )
            log.warning(
                "%d new rows of the load of %s equal stored ones, and count",
                first_overlap.shared,
                first_overlap.loaded_at,
            )
        num_copies = F.expr("int(if(again, fresh - shared, fresh))")
        exploded_row = F.explode(
            F.array_repeat(F.struct(*self._names), num_copies)
        ).alias("row")
        flagged_counts = lookup_join(
            row_counts,
            load_totals.select("loaded_at", "again"),
            "loaded_at",
            match_nulls=True,
        )
        return flagged_counts.select(exploded_row).select("row.*")
