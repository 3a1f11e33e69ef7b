"""Tests for write atomicity, idempotency and compaction of stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shelfpulse.sources.schemas import LONG, TEXT, columns
from shelfpulse.sources.sinks import read_output, write_output
from shelfpulse.sources.stores import PartitionedTable, VersionedTable, is_scattered
from tests.support import assert_same_rows, list_data_files, make_df

SCHEMA = columns(key=TEXT, value=LONG)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "key string, value long", pairs)


@pytest.fixture
def failing_rows(spark):
    return spark.range(4).select(
        F.lit("a").alias("key"), F.raise_error("lost on purpose").alias("value")
    )


def add_up(pairs):
    return pairs.groupBy("key").agg(F.sum("value").alias("value"))


def test_replace_is_atomic(spark, output, rows, failing_rows):
    table = VersionedTable(spark, output, SCHEMA)
    assert (table.latest_version(), table.read().collect()) == (-1, [])
    table.replace(rows(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_rows)
    assert table.read().collect() == [("a", 1)]
    table.replace(rows())
    assert table.read().collect() == []


def test_upsert_handles_null_values_and_null_keys(spark, output, rows):
    table = VersionedTable(spark, output, SCHEMA, ["key"])
    table.upsert(rows(("a", 1), ("b", 1), (None, 1)))
    table.upsert(rows(("a", None), (None, 2)))
    assert_same_rows(table.read().collect(), [("a", None), ("b", 1), (None, 2)])


def test_replayed_versions_are_idempotent_across_compactions(spark, output, rows):
    table = VersionedTable(spark, output, SCHEMA, ["key"], compact_after=2)
    for version in (0, 0, 1, 2, 2, 3, 3, 4):
        table.fold(rows(("all", 1), (None, 2), (f"only {version}", 1)), add_up, version)
    expected = [
        ("all", 5),
        (None, 10),
        *((f"only {version}", 1) for version in range(5)),
    ]
    assert_same_rows(table.read().collect(), expected)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1

    referenced_files = table.read().inputFiles() + table.read(before=4).inputFiles()
    assert len(table.expired_folders()) == 3
    assert not any(
        folder in file
        for folder in table.expired_folders()
        for file in referenced_files
    )


def test_replayed_appends_are_idempotent(spark, output, rows):
    table = VersionedTable(spark, output, SCHEMA)
    for version in (0, 1, 1):
        table.append(rows(("same", 1)), version)
    assert table.read().count() == 2


def test_appends_are_compacted(spark, output, rows):
    table = VersionedTable(spark, output, SCHEMA, compact_after=3)
    for version in (0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 8, 9, 10, 11, 12):
        table.append(rows(("added", version)), version)
    assert sorted(row.value for row in table.read().collect()) == list(range(13))
    assert sorted(row.value for row in table.read(before=8).collect()) == list(range(8))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert not any(
        folder in file
        for folder in table.expired_folders()
        for file in table.read().inputFiles()
    )


def test_replace_partitions_overwrites_only_written_partitions(
    spark, output, rows, failing_rows
):
    table = PartitionedTable(spark, output, SCHEMA, ["key"])
    table.replace_partitions(rows(("a", 1), ("007", 1)))
    table.replace_partitions(rows(("a", 2), ("a", 2)))
    with pytest.raises(SparkRuntimeException):
        table.replace_partitions(failing_rows)
    assert_same_rows(table.read().collect(), [("a", 2), ("a", 2), ("007", 1)])


@pytest.mark.parametrize(
    ("key", "scattered", "files"), [("id div 100000", False, 4), ("id % 5", True, 5)]
)
def test_rows_are_shuffled_only_to_avoid_small_files(
    spark, output, key, scattered, files
):
    df = spark.range(0, 400_000, 1, 4).selectExpr(f"{key} AS key", "id AS value")
    assert is_scattered(df, ["key"]) == scattered
    table = PartitionedTable(spark, output, SCHEMA, ["key"])
    table.replace_partitions(df, rebalance=scattered)
    assert (len(list_data_files(output)), table.read().count()) == (files, 400_000)


@pytest.mark.parametrize("partition_by", [[], ["value"]])
def test_write_overwrites_previous_output_but_not_unrelated_files(
    spark, output, rows, partition_by
):
    for value in (1, 2):
        write_output(rows(("a", value)), output, "list", partition_by=partition_by)
    assert read_output(spark, output, "list", SCHEMA).collect() == [("a", 2)]

    notes = Path(output, "list", "notes.txt")
    notes.write_text("added by hand")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_output(rows(("a", 3)), output, "list", partition_by=partition_by)
    assert notes.exists()
