"""Tests for incremental stock ingestion and for auditing and repairing stored snapshots."""

from __future__ import annotations

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shelfpulse import FileSource, Tables
from shelfpulse.jobs.ingest import StockStore
from shelfpulse.jobs.progress import CommitLog
from shelfpulse.jobs.repairs import RepairError
from shelfpulse.plans.registry import build_reference_sql
from shelfpulse.sources.tables import SourceFiles
from tests.awkward import LAST_DAY
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    list_data_files,
    make_source_df,
    corrupt_file,
    stopped_at,
)


def snapshot(age_days: int, *item_ids: str | None, qty: int = 1) -> list[dict]:
    day = LAST_DAY - timedelta(days=age_days)
    return [
        {"marketplace": "alpha", "dt": day, "item_id": item, "size": "m", "qty": qty}
        for item in item_ids
    ]


def landed(spark, folder: Path, **files: list[dict]) -> SourceFiles:
    folder.mkdir(exist_ok=True)
    for name, rows in files.items():
        pq.write_table(
            make_arrow_table("stock_daily", rows), folder / f"{name}.parquet"
        )
    return Tables(spark, stock_daily=FileSource(str(folder))).files("stock_daily")


def collect_by_age(df: DataFrame, column: str) -> dict:
    return {(LAST_DAY - row.dt).days: row[column] for row in df.collect()}


def items(store: StockStore) -> str:
    return "".join(sorted(row.item_id for row in store.stored().collect()))


def test_refresh_reads_and_writes_only_new_or_changed_snapshots(
    spark, tmp_path, output
):
    store = StockStore(spark, output)
    folder = tmp_path / "in"
    store.refresh(
        landed(
            spark, folder, old=snapshot(2, "a", None), half=snapshot(1, "b"), empty=[]
        )
    )
    corrupt_file(folder / "old.parquet")
    corrupt_file(folder / "empty.parquet")

    source = landed(spark, folder, other_half=snapshot(1, "b"), new=snapshot(0, "c"))
    with stopped_at(CommitLog, "commit"):
        store.refresh(source)
    assert items(store) == "AB"
    assert collect_by_age(store.refresh(source), "action") == {
        0: "added",
        1: "replaced",
        2: "unchanged",
    }
    assert items(store) == "ABBC" and list(
        collect_by_age(store.expired_folders(), "folder")
    ) == [1]

    files_before = list_data_files(output)
    for file in folder.iterdir():
        corrupt_file(file)
    store.refresh(landed(spark, folder))
    assert list_data_files(output) == files_before


def test_change_detection_compares_cleaned_rows_regardless_of_file_layout(
    spark, tmp_path, output
):
    store = StockStore(spark, output)
    store.ingest(
        make_source_df(
            spark,
            "stock_daily",
            snapshot(0, "a", "b") + snapshot(1, "c") + snapshot(2, "d"),
        )
    )
    source = landed(
        spark,
        tmp_path / "in",
        one=snapshot(0, "B "),
        two=snapshot(0, "A") + snapshot(1, "c", qty=2),
    )
    assert collect_by_age(store.refresh(source), "action") == {
        0: "unchanged",
        1: "replaced",
    }
    assert collect_by_age(store.summary(), "total_qty") == {0: 2, 1: 2, 2: 1}


def test_snapshot_below_min_share_is_held_back(spark, output, caplog):
    store = StockStore(spark, output)
    store.ingest(
        make_source_df(
            spark, "stock_daily", snapshot(0, *"abcd") + snapshot(1, *"wxyz")
        )
    )
    truncated_df = make_source_df(
        spark, "stock_daily", snapshot(0, *"ab") + snapshot(1, "w")
    )
    assert collect_by_age(store.refresh(truncated_df, min_share=0.5), "action") == {
        0: "replaced",
        1: "held_back",
    }
    assert items(store) == "ABWXYZ" and "held back" in caplog.text
    store.refresh(truncated_df)
    assert items(store) == "ABW"


def test_refresh_tracks_snapshot_with_null_date_and_blank_marketplace(spark, output):
    store = StockStore(spark, output)
    df = make_source_df(spark, "stock_daily", [{"marketplace": "", "item_id": "a"}])
    assert store.refresh(df).collect() == [("", None, 1, 0, "added")]
    assert store.refresh(df).collect() == [("", None, 1, 1, "unchanged")]
    assert [row.reason for row in store.rejected().collect()] == ["missing dt"]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_appends_to_partitioned_source_are_fully_ingested(
    spark, awkward_dir, tmp_path, output, file_format
):
    stock = Tables(spark, awkward_dir)["stock_daily"]
    store = StockStore(spark, output)
    source = FileSource(str(tmp_path / "in"), file_format)
    first_batch_filter = f"(dt < '{LAST_DAY}' OR qty > 5) IS TRUE"
    for predicate in (first_batch_filter, f"NOT ({first_batch_filter})"):
        stock.filter(predicate).write.save(
            source.path, file_format, "append", "marketplace"
        )
        store.refresh(Tables(spark, stock_daily=source).files("stock_daily"))
    assert_matches_sql(
        store.summary(), awkward_dir, build_reference_sql("stock_snapshot_ingest")
    )


def test_new_file_with_missing_column_fails_every_run_until_fixed(
    spark, tmp_path, output
):
    store = StockStore(spark, output)
    folder = tmp_path / "in"
    store.refresh(landed(spark, folder, old=snapshot(1, "a")))
    pq.write_table(
        make_arrow_table("stock_daily", snapshot(0, "b")).drop_columns("qty"),
        folder / "new.parquet",
    )
    for _ in range(2):
        with pytest.raises(Exception, match="lacks required columns: qty"):
            store.refresh(landed(spark, folder))
    store.refresh(landed(spark, folder, new=snapshot(0, "b")))
    assert items(store) == "AB"


def test_corrupt_snapshots_are_detected_and_repaired_only_from_matching_rows(
    spark, tmp_path, output
):
    store = StockStore(spark, output)
    folder = tmp_path / "in"
    store.refresh(
        landed(
            spark, folder, a=snapshot(0, "a"), b=snapshot(1, "b"), c=snapshot(2, "c")
        )
    )
    # Intentionally duplicate one stored file and corrupt another.
    _, duplicated_file, unreadable_file = sorted(list_data_files(f"{output}/stock"))
    shutil.copy(duplicated_file, duplicated_file.with_name("part-copy.parquet"))
    corrupt_file(unreadable_file)
    assert collect_by_age(store.audit(), "state") == {
        0: "rows_lost",
        1: "rows_added",
        2: "intact",
    }

    files_before = list_data_files(output)
    with pytest.raises(RepairError):
        store.repair(
            make_source_df(spark, "stock_daily", snapshot(0, "a") + snapshot(1, "x"))
        )
    assert list_data_files(output) == files_before

    corrupt_file(folder / "c.parquet")
    source = landed(spark, folder, d=snapshot(3, "d"))
    assert sorted(collect_by_age(store.repair(source), "state")) == [0, 1]
    assert items(store) == "ABC" and store.repair(source).isEmpty()
