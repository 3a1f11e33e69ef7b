"""Tests for auditing and correcting stored funnel loads, and for finding stock folders superseded by reloads."""

from __future__ import annotations

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfpulse import FileSource, Tables
from shelfpulse.jobs.ingest import FunnelStore, StockStore
from shelfpulse.jobs.loads import AmbiguousLoadError
from shelfpulse.jobs.progress import CommitLog
from shelfpulse.sources.tables import SourceFiles
from tests.awkward import LAST_DAY, LOAD_TIMES
from tests.support import (
    make_arrow_table,
    collect_by_key,
    list_data_files,
    make_source_df,
    corrupt_file,
    stopped_at,
)


def load(load_index: int, listings: list[int | None]) -> list[dict]:
    """Build the funnel rows for one load. Each load uses a distinct date, so it is stored in separate files."""
    day = LAST_DAY - timedelta(days=load_index)
    return [
        {
            "listing_id": listing_id,
            "dt": day,
            "clicks": 1,
            "loaded_at": LOAD_TIMES[load_index],
        }
        for listing_id in listings
    ]


def landed(spark, folder: Path, **files: list[dict]) -> SourceFiles:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in files.items():
        pq.write_table(
            make_arrow_table("funnel_daily", rows), folder / f"{name}.parquet"
        )
    source = FileSource(str(folder), options={"recursiveFileLookup": "true"})
    return Tables(spark, funnel_daily=source).files("funnel_daily")


def listings(store: FunnelStore) -> list[int]:
    return sorted(row.listing_id for row in store.stored().collect())


def states(store: FunnelStore) -> list[str]:
    audit = collect_by_key(store.audit(), "loaded_at")
    return [audit[loaded_at].state for loaded_at in LOAD_TIMES if loaded_at in audit]


def test_correction_atomically_replaces_only_matching_loads(spark, tmp_path, output):
    store = FunnelStore(spark, output)
    folder = tmp_path / "in"
    store.ingest(landed(spark, folder, both=load(0, [1, 2, None]) + load(1, [10])))
    correction_files = landed(spark, folder / "corrected", first=load(0, [1, 3]))
    with stopped_at(CommitLog, "commit"):
        store.correct(correction_files)
    assert listings(store) == [1, 2, 10]
    store.correct(correction_files)
    assert listings(store) == [1, 3, 10] and store.rejected().isEmpty()

    corrupt_file(folder / "both.parquet")
    corrupt_file(folder / "corrected" / "first.parquet")
    store.ingest(landed(spark, folder, late=load(0, [4])))
    assert listings(store) == [1, 3, 4, 10] and states(store) == ["intact"] * 2


def test_superseded_file_is_not_reingested_from_another_path(spark, tmp_path, output):
    store = FunnelStore(spark, output)
    store.ingest(
        landed(spark, tmp_path / "in", right=load(0, [1]), wrong=load(0, [2, 2]))
    )
    store.correct(landed(spark, tmp_path / "in", wrong=load(0, [3])))
    store.ingest(
        landed(
            spark,
            tmp_path / "old",
            wrong=load(0, [2, 2]),
            exported_again=load(0, [1, 3]),
        )
    )
    assert listings(store) == [1, 3]


def test_audit_detects_corrupt_loads_and_correction_repairs_them(spark, output):
    store = FunnelStore(spark, output)
    source_df = make_source_df(
        spark,
        "funnel_daily",
        [row for load_index in range(4) for row in load(load_index, [1, 2])],
    )
    store.ingest(source_df.selectExpr("1 AS surplus", *reversed(source_df.columns)))

    # Tamper with three stored files. Delete the rewritten files' .crc files so local checksum checks don't fail the read.
    modified_file, duplicated_file, emptied_file, _ = sorted(
        list_data_files(f"{output}/funnel")
    )
    shutil.copy(duplicated_file, duplicated_file.with_name("part-copy.parquet"))
    table = pq.ParquetFile(modified_file).read()
    modified_table = table.set_column(
        table.column_names.index("clicks"), "clicks", pa.array([1, 2])
    )
    for file, content in (
        (modified_file, modified_table),
        (emptied_file, table.slice(0, 0)),
    ):
        file.with_name(f".{file.name}.crc").unlink()
        pq.write_table(content, file)
    assert states(store) == ["intact", "rows_lost", "rows_added", "rows_changed"]

    store.correct(source_df)
    assert states(store) == ["intact"] * 4 and listings(store) == [1] * 4 + [2] * 4


def test_strict_ingest_rejects_partial_overlap(spark, tmp_path, output):
    store = FunnelStore(spark, output)
    store.ingest(landed(spark, tmp_path / "in", first=load(0, [1, 2, 3])))
    overlapping_files = landed(spark, tmp_path / "again", second=load(0, [1, 4, 5]))
    with pytest.raises(AmbiguousLoadError):
        store.ingest(overlapping_files, strict=True)
    with pytest.raises(ValueError, match="exclude each other"):
        store.ingest(overlapping_files, only_new_rows=True, strict=True)
    assert listings(store) == [1, 2, 3]


def test_expired_stock_folders_exclude_current_and_in_progress_loads(spark, output):
    def make_snapshot_df(marketplace: str, *item_ids: str | None):
        rows = [
            {"marketplace": marketplace, "dt": LAST_DAY, "item_id": item_id}
            for item_id in item_ids
        ]
        return make_source_df(spark, "stock_daily", rows)

    store = StockStore(spark, output)
    assert store.expired_folders().isEmpty()
    store.ingest(
        make_snapshot_df("007", "old", None)
        .union(make_snapshot_df("", "kept"))
        .union(make_snapshot_df("a/b", "kept"))
    )
    superseded_files = {
        file
        for file in list_data_files(f"{output}/stock")
        if "marketplace=007" in file.parts
    }
    store.ingest(make_snapshot_df("007", "new"))
    with stopped_at(CommitLog, "commit"):
        store.ingest(make_snapshot_df("007", "still loading"))

    expired = store.expired_folders().collect()
    assert sorted(row.folder for row in expired) == sorted(
        {f"file:{file.parent}" for file in superseded_files}
    )
    assert sum(row.bytes for row in expired) == sum(
        file.stat().st_size for file in superseded_files
    )
    for file in superseded_files:
        corrupt_file(file)
    assert sorted(row.item_id for row in store.stored().collect()) == [
        "KEPT",
        "KEPT",
        "NEW",
    ]
