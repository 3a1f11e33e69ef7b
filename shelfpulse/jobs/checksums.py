"""Verify data using row counts and summed row hashes, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfpulse.functions.sums import totals

CHECKSUM_TYPE = DecimalType(38, 0)
CHECKSUM_COLUMNS = ("row_count", "checksum")
INTACT = "intact"


def row_hash(column_names: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, since ``xxhash64`` skips nulls."""
    return F.xxhash64(*column_names, *(F.isnull(name) for name in column_names))


def content(column_names: Sequence[str]) -> list[Column]:
    """Return the ``row_count`` and ``checksum`` aggregates. Both are additive across partitions."""
    return [
        F.count("*").alias("row_count"),
        F.sum(row_hash(column_names).cast(CHECKSUM_TYPE)).alias("checksum"),
    ]


def compare_checksums(
    actual_df: DataFrame,
    expected_df: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compare actual and expected row counts and checksums, grouped by ``keys`` (including null keys).

    The expected count is returned as ``written_rows``, and ``state`` is intact, rows_lost, rows_added or rows_changed.
    ``extra_aggs`` are additional aggregates over ``actual_df``.
    """
    expected_df = expected_df.select(
        *keys,
        F.col("row_count").alias("written_rows"),
        F.col("checksum").alias("written_checksum"),
    )
    grouped = actual_df.unionByName(expected_df, allowMissingColumns=True).groupBy(
        *keys
    )
    state = (
        F.when(F.expr("row_count < written_rows"), "rows_lost")
        .when(F.expr("row_count > written_rows"), "rows_added")
        .when(F.expr("checksum <> written_checksum"), "rows_changed")
        .otherwise(INTACT)
    )
    return grouped.agg(
        *totals(*CHECKSUM_COLUMNS, "written_rows", "written_checksum"), *extra_aggs
    ).withColumn("state", state)


def find_checksum_mismatches(
    actual_df: DataFrame, expected_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows from :func:`compare_checksums` whose row count or checksum does not match."""
    return compare_checksums(actual_df, expected_df, keys).filter(
        F.col("state") != INTACT
    )
