"""Partition sizing by row count, for sorts and high-cardinality aggregations.

Spark splits scans by compressed size and never splits a row group. Daily facts compress to a few bytes per row, so one
task may read tens of millions of rows. Such a task should stream its rows to a shuffle rather than buffer them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def fits_one_task(row_count: int) -> bool:
    return row_count <= ROWS_PER_TASK


def _get_partition_count(df: DataFrame, row_count: int) -> int:
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_keys(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Hash-partition up to ``row_count`` rows by ``keys``, targeting :data:`ROWS_PER_TASK` rows per partition.

    An aggregation on these keys then needs no further shuffle and keeps no aggregation state in the scan tasks.
    """
    return (
        df
        if fits_one_task(row_count)
        else df.repartition(_get_partition_count(df, row_count), *keys)
    )


def repartition_by_range(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Range-partition up to ``row_count`` rows by ``keys``, with at most about :data:`ROWS_PER_TASK` per partition.

    Skewed keys are split by the remaining columns, and duplicate rows by their source partition id.
    """
    range_cols = [*keys, *(name for name in df.columns if name not in keys), "_origin"]
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.repartitionByRange(
        _get_partition_count(df, row_count), *range_cols
    ).drop("_origin")
