"""Funnel loads whose files are split over runs, moved, copied and exported again."""

from __future__ import annotations

from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from shelfpulse import FileSource, Tables
from shelfpulse.jobs.ingest import FunnelStore
from shelfpulse.jobs.loads import AmbiguousLoadError
from shelfpulse.jobs.progress import CommitLog
from shelfpulse.plans.registry import build_reference_sql
from shelfpulse.plans.traffic.queries import funnel_ingest
from tests.awkward import LAST_DAY, LOAD_TIMES
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    list_data_files,
    make_source_df,
    corrupt_file,
    stopped_at,
)

A, B, C = ([*range(start, start + 100)] for start in (0, 100, 200))


def make_load_rows(listing_ids: list[int]) -> list[dict]:
    return [
        {
            "listing_id": listing,
            "dt": LAST_DAY,
            "clicks": listing,
            "loaded_at": LOAD_TIMES[0],
        }
        for listing in listing_ids
    ]


class LandingZone:
    """Source folders of funnel files from a single load, and the store that ingests them."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.root = root
        self.store = FunnelStore(spark, str(root / "store"))

    def file(self, folder: str, name: str) -> Path:
        return self.root / folder / f"{name}, 100%.parquet"

    def offer(
        self, folder: str, only_new_rows: bool = False, **files: list[int]
    ) -> list[int]:
        """Write files to a folder, ingest the folder, and return the sorted listing IDs in the store."""
        (self.root / folder).mkdir(exist_ok=True)
        for name, listing_ids in files.items():
            pq.write_table(
                make_arrow_table("funnel_daily", make_load_rows(listing_ids)),
                self.file(folder, name),
            )
        tables = Tables(self.spark, funnel_daily=FileSource(str(self.root / folder)))
        self.store.ingest(tables.files("funnel_daily"), only_new_rows)
        return sorted(row.listing_id for row in self.store.stored().collect())


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


def test_multi_file_load_is_fully_ingested_without_rereading_files(landing):
    assert landing.offer("in", first=[1, 10, 100], empty=[]) == [1, 10, 100]
    corrupt_file(landing.file("in", "first"))
    corrupt_file(landing.file("in", "empty"))
    with stopped_at(CommitLog, "commit"):
        landing.offer("in", second=[1])
    assert landing.offer("in", third=[10]) == [1, 1, 10, 10, 100]
    files_before = list_data_files(landing.root / "store")
    landing.offer("in")
    assert list_data_files(landing.root / "store") == files_before
    assert landing.offer("exported again", whole=[1, 1, 10, 10, 100]) == [
        1,
        1,
        10,
        10,
        100,
    ]


def test_moved_file_is_deduplicated_by_content(landing):
    landing.offer("in", a=A, b=B)
    assert landing.offer("elsewhere", renamed=B[::-1], c=C) == A + B + C
    corrupt_file(landing.file("elsewhere", "renamed"))
    assert landing.offer("elsewhere", late=A) == A + B + C


def test_identical_files_in_same_folder_are_all_ingested(landing):
    assert landing.offer("in", one=[1], two=[1]) == [1] * 2
    assert landing.offer("in", three=[1]) == [1] * 3
    assert landing.offer("fewer", one=[1], two=[1]) == [1] * 3
    assert landing.offer("more", one=[1], two=[1], three=[1], four=[1]) == [1] * 4


def test_new_file_may_duplicate_rows_of_file_no_longer_in_source(landing, caplog):
    landing.offer("in", first=[1, 2, 3])
    assert landing.offer("elsewhere", second=[1, 4]) == [1, 1, 2, 3, 4]
    assert "equal stored ones" in caplog.text


def test_rows_in_rewritten_files_are_ingested_once(landing):
    landing.offer("in", a=A, b=[0, *B])
    assert landing.offer("in", b=[0, *B, *C]) == [0, *A, *B, *C]


def test_large_partial_overlap_is_rejected_unless_only_new_rows_is_set(landing):
    landing.offer("in", a=A, b=B)
    files_before = list_data_files(landing.root / "store")
    for folder, listing_ids in {
        "corrected": [*A[1:], *B[1:], 999],
        "merged": B + C + C,
        "part": A[:2],
    }.items():
        with pytest.raises(AmbiguousLoadError):
            landing.offer(folder, unclear=listing_ids)
    assert list_data_files(landing.root / "store") == files_before
    assert landing.offer("part", only_new_rows=True) == sorted(A + B + A[:2])


def test_batches_without_source_files_are_appended_or_rejected_but_never_dropped(
    spark, output
):
    store = FunnelStore(spark, output)
    for listing_ids in ([1, 2, 2], [3], [1, 2, 2, 2, 3]):
        store.ingest(make_source_df(spark, "funnel_daily", make_load_rows(listing_ids)))
    for listing_ids in ([3, 4], [1, 2, 3]):
        with pytest.raises(AmbiguousLoadError):
            store.ingest(
                make_source_df(spark, "funnel_daily", make_load_rows(listing_ids))
            )
    assert sorted(row.listing_id for row in store.stored().collect()) == [1, 2, 2, 2, 3]


@pytest.mark.parametrize(
    ("file_format", "save"),
    [("parquet", pq.write_table), ("csv", pyarrow.csv.write_csv)],
)
def test_table_split_across_files_and_folders_is_ingested_once(
    spark, sample_dir, tmp_path, output, file_format, save
):
    funnel = pq.read_table(f"{sample_dir}/funnel_daily.parquet")
    for folder, shards in {"first": (0, 1), "second": (1, 2)}.items():
        (tmp_path / folder).mkdir()
        for shard in shards:
            save(
                funnel.take([*range(shard, len(funnel), 3)]),
                tmp_path / folder / f"{folder}-{shard}.{file_format}",
            )
        source = FileSource(str(tmp_path / folder), file_format)
        summary_df = funnel_ingest(spark, Tables(spark, funnel_daily=source), output)
    assert_matches_sql(summary_df, sample_dir, build_reference_sql("funnel_ingest"))
