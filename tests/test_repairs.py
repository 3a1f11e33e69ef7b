"""Tests for repairing funnel loads whose stored files are corrupted. All corruption here is intentional."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfpulse import Tables
from shelfpulse.jobs.ingest import FunnelStore
from shelfpulse.jobs.progress import CommitLog
from shelfpulse.jobs.repairs import RepairError
from shelfpulse.plans.registry import build_reference_sql
from tests.awkward import LAST_DAY, LOAD_TIMES
from tests.support import (
    assert_matches_sql,
    list_data_files,
    count_scanned_rows,
    make_source_df,
    corrupt_file,
    stopped_at,
)
from tests.test_corrections import landed, listings, load, states


def make_late_row(load_index: int, listing_id: int) -> dict:
    """Build a late-arriving row for the given load that falls in the same date partition as load 0."""
    return {**load(load_index, [listing_id])[0], "dt": LAST_DAY}


def test_repair_recovers_from_corrupt_file_and_reads_only_required_files(
    spark, tmp_path, output
):
    store = FunnelStore(spark, output)
    folder = tmp_path / "in"
    files = {
        "first": load(0, [1, 1, None]),
        "second": [*load(1, [10]), make_late_row(1, 11)],
        "third": load(2, [20]),
    }
    store.ingest(landed(spark, folder, **files))
    [corrupt_path] = list_data_files(f"{output}/funnel/status=rejected")
    corrupt_file(corrupt_path)
    corrupt_file(folder / "third.parquet")
    assert states(store) == ["rows_lost", "intact", "intact"]

    source = landed(spark, folder, further=load(0, [2]))
    with stopped_at(CommitLog, "commit"):
        store.repair(source)
    assert dict(store.repair(source).collect()) == {LOAD_TIMES[0]: 3, LOAD_TIMES[1]: 2}
    assert (
        listings(store) == [1, 1, 10, 11, 20] and len(store.rejected().collect()) == 1
    )
    expired = store.expired_folders().collect()
    assert f"file:{corrupt_path.parent}" in {row.folder for row in expired}
    assert {row.dt for row in expired} == {LAST_DAY, LAST_DAY - timedelta(days=1)}

    store.ingest(source)
    store.ingest(landed(spark, tmp_path / "moved", renamed=files["first"]))
    assert listings(store) == [1, 1, 2, 10, 11, 20] and store.repair(source).isEmpty()


def test_repair_accepts_reexport_but_rejects_changed_rows(spark, tmp_path, output):
    store = FunnelStore(spark, output)
    store.ingest(landed(spark, tmp_path / "in", whole=load(0, [1, 2])))
    [file] = list_data_files(f"{output}/funnel")
    shutil.copy(file, file.with_name("part-copy.parquet"))
    files_before = list_data_files(output)
    with pytest.raises(RepairError):
        store.repair(landed(spark, tmp_path / "changed", whole=load(0, [1, 3])))
    assert list_data_files(output) == files_before
    store.repair(
        landed(
            spark,
            tmp_path / "again",
            one=load(0, [1]),
            two=load(0, [2]) + load(1, [10]),
        )
    )
    assert listings(store) == [1, 2]


def test_repaired_store_matches_source_including_null_date_rows(
    spark, awkward_dir, output
):
    funnel_df = Tables(spark, awkward_dir)["funnel_daily"]
    store = FunnelStore(spark, output)
    assert store.repair(funnel_df).isEmpty() and store.expired_folders().isEmpty()
    store.ingest(funnel_df)
    for file in list_data_files(f"{output}/funnel"):
        if file.parts[-3] in ("dt=__HIVE_DEFAULT_PARTITION__", f"dt={LAST_DAY}"):
            corrupt_file(file)
    store.repair(funnel_df.withColumn("path", F.lit("another column")))
    assert_matches_sql(
        store.summary(), awkward_dir, build_reference_sql("funnel_ingest")
    )
    assert_matches_sql(
        store.audit(), awkward_dir, build_reference_sql("funnel_load_audit")
    )


def test_corrections_do_not_increase_scanned_row_count(spark, output, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    store = FunnelStore(spark, output)
    store.ingest(
        make_source_df(spark, "funnel_daily", load(0, [1, 2, 3]) + load(1, [10]))
    )
    for corrected_id in (4, 5):
        store.correct(
            make_source_df(spark, "funnel_daily", load(0, [1, 2, corrected_id]))
        )
        assert count_scanned_rows(store.stored(), f"{output}/funnel") == 4
