"""Detect corrupted loads and restore them from their source.

A repair never changes a load's contents: it rewrites the load only from rows that match the row count and checksum in
the manifest. Readers must then skip the corrupted partition entirely, so all loads in that partition are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.sums import totals
from shelfpulse.jobs.checksums import (
    CHECKSUM_COLUMNS,
    compare_checksums,
    content,
    find_checksum_mismatches,
)
from shelfpulse.jobs.loads import (
    PARTITION_KEY,
    FILE_LOAD_KEY,
    build_manifest_entries,
    drop_superseded_rows,
    join_loads,
)
from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.sources.tables import FILE_SCHEMA, SourceFiles
from shelfpulse.workspace import materialize

_LOAD_DAY_KEY = ["loaded_at", "dt"]


class RepairError(ValueError):
    """Raised when the source no longer contains a load as it was originally stored."""


def audit_loads(stored_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each load in ``stored_df`` with the row count and checksum recorded in the manifest.

    Rows with a ``reason`` count as rejected. The ``state`` is intact, rows_lost, rows_added or rows_changed.
    """
    rejected_count = F.count("reason").alias("rejected_rows")
    actual = stored_df.groupBy(*_LOAD_DAY_KEY).agg(
        *content(stored_df.drop("reason").columns), rejected_count
    )
    write_entries = drop_superseded_rows(manifest, manifest).filter("path IS NULL")
    date_range_aggs = F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    audit = compare_checksums(
        actual, write_entries, ["loaded_at"], *totals("rejected_rows"), *date_range_aggs
    )
    count_exprs = (
        "written_rows",
        "row_count - rejected_rows AS stored_rows",
        "rejected_rows",
    )
    return audit.selectExpr("loaded_at", *count_exprs, "first_dt", "last_dt", "state")


class RepairPlan:
    """The ``loads`` to rewrite, with their expected counts and checksums, based on the rows left in ``stored_df``."""

    def __init__(self, stored_df: DataFrame, manifest: DataFrame) -> None:
        self._names = stored_df.columns
        manifest = drop_superseded_rows(manifest, manifest)
        write_entries = manifest.filter("path IS NULL")
        mismatches = find_checksum_mismatches(
            stored_df.groupBy(*_LOAD_DAY_KEY).agg(*content(self._names)),
            write_entries,
            _LOAD_DAY_KEY,
        )
        corrupted_partitions = lookup_join(
            write_entries,
            mismatches.select(*_LOAD_DAY_KEY),
            _LOAD_DAY_KEY,
            "left_semi",
            match_nulls=True,
        ).select(*PARTITION_KEY)
        affected_loads = (
            lookup_join(
                write_entries,
                corrupted_partitions,
                PARTITION_KEY,
                "left_semi",
                match_nulls=True,
            )
            .select("loaded_at")
            .distinct()
        )
        affected_entries = materialize(
            join_loads(manifest, materialize(affected_loads))
        )
        self._pieces = affected_entries.filter("row_count > 0 AND path IS NOT NULL")
        self.loads = (
            affected_entries.filter("path IS NULL")
            .groupBy("loaded_at")
            .agg(*totals(*CHECKSUM_COLUMNS))
        )

    def rows(self, source: DataFrame | SourceFiles) -> DataFrame:
        """Read and verify the affected loads. If their original files are still present, no other files are read."""
        source_df = (
            self._from_files(source)
            if isinstance(source, SourceFiles)
            else join_loads(source, self.loads)
        )
        self._verify(source_df.groupBy("loaded_at").agg(*content(self._names)))
        return source_df.select(*self._names)

    def receipts(self, written_df: DataFrame) -> DataFrame:
        """Build manifest entries that supersede the corrupted rows and keep their source files marked as processed."""
        write_entries = materialize(
            build_manifest_entries(written_df, self._names, corrects=True)
        )
        self._verify(write_entries)
        return self._pieces.unionByName(write_entries, allowMissingColumns=True)

    def _from_files(self, source: SourceFiles) -> DataFrame:
        pieces = materialize(
            self._pieces.join(source.listing, FILE_SCHEMA.names, "left_semi")
        )
        if not find_checksum_mismatches(pieces, self.loads, ["loaded_at"]).isEmpty():
            return join_loads(source.rows, self.loads)
        piece_keys = broadcast_if_small(pieces.select(*FILE_LOAD_KEY))
        return lookup_join(
            source.rows_near(pieces),
            piece_keys,
            FILE_LOAD_KEY,
            "left_semi",
            match_nulls=True,
        )

    def _verify(self, actual: DataFrame) -> None:
        if mismatch := find_checksum_mismatches(
            actual, self.loads, ["loaded_at"]
        ).first():
            raise RepairError(
                f"the source's {mismatch.row_count} rows of the load of {mismatch.loaded_at} are not the "
                f"{mismatch.written_rows} that were stored; offer those, or offer these as a correction"
            )
