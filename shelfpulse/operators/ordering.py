"""Row numbering and running sums that scale to groups of any size.

A plain window processes each group in one task. Here rows are range-partitioned by group and sort keys, so a
large group spans many partitions. Each partition is computed independently, then offset by the same group's
total in the preceding partitions. At most one group per partition continues from the previous one, so the
offsets have at most one row per shuffle partition and are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.sums import coalesce_zero, totals
from shelfpulse.operators.joins import lookup_join
from shelfpulse.workspace import materialize

_PARTITION_ID_COLUMN = "_slice"

Order = Sequence[Column | str]


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition ``df``. Boundaries are sampled, so a checkpoint keeps them stable across both passes."""
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _PARTITION_ID_COLUMN, F.spark_partition_id()
        )
    )


def _apply_partition_offsets(
    partials: DataFrame,
    partition_stats: DataFrame,
    group_by: Sequence[str],
    offset_exprs: dict[str, Column],
) -> DataFrame:
    """Evaluate offsets on ``partition_stats`` (one row per group and partition) and add them to ``partials``."""
    is_continuation = (
        F.row_number().over(Window.partitionBy(*group_by).orderBy(_PARTITION_ID_COLUMN))
        > 1
    )
    offset_struct = F.struct(*(expr.alias(name) for name, expr in offset_exprs.items()))
    offsets = partition_stats.select(
        *group_by,
        _PARTITION_ID_COLUMN,
        F.when(is_continuation, offset_struct).alias("_shift"),
    ).filter("_shift IS NOT NULL")
    joined = lookup_join(
        partials,
        F.broadcast(offsets),
        [*group_by, _PARTITION_ID_COLUMN],
        match_nulls=True,
    )
    adjusted_cols = {
        name: F.col(name) + coalesce_zero(F.col("_shift")[name])
        for name in offset_exprs
    }
    return joined.withColumns(adjusted_cols).drop(_PARTITION_ID_COLUMN, "_shift")


def _running_sums(
    partitioned: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    sum_cols: Sequence[str],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*group_by, _PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partials = partitioned.withColumns(
        {name: coalesce_zero(F.sum(name).over(running_window)) for name in sum_cols}
    )
    partition_stats = partitioned.groupBy(*group_by, _PARTITION_ID_COLUMN).agg(
        *totals(*sum_cols)
    )
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy(_PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _apply_partition_offsets(
        partials,
        partition_stats,
        group_by,
        {name: F.sum(name).over(offset_window) for name in sum_cols},
    )


def running_sums(
    df: DataFrame, group_by: Sequence[str], order_by: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """Replace each of ``sum_cols`` with its running sum within the group, including the current row."""
    return _running_sums(
        _range_partition(df, group_by, order_by), group_by, order_by, sum_cols
    )


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    output_col: str,
    count_as: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, without gaps. With no ``group_by``, all rows are one group.

    ``count_as`` adds a column with the group's row count, and requires a non-empty ``group_by``.
    """
    partitioned = _range_partition(df, group_by, order_by)
    numbered = _running_sums(
        partitioned.withColumn(output_col, F.lit(1)), group_by, order_by, [output_col]
    )
    if count_as is None:
        return numbered
    return lookup_join(
        numbered,
        partitioned.groupBy(*group_by).agg(F.count("*").alias(count_as)),
        group_by,
        match_nulls=True,
    )


def number_runs(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Assign each row a 1-based run number, where a run is a sequence of consecutive rows with equal ``value_col``."""
    local_window = Window.partitionBy(*group_by, _PARTITION_ID_COLUMN).orderBy(
        *order_by
    )
    is_run_start = (F.row_number().over(local_window) == 1) | ~F.col(
        value_col
    ).eqNullSafe(F.lag(value_col).over(local_window))
    partials = (
        _range_partition(df, group_by, order_by)
        .withColumn(output_col, is_run_start.cast("int"))
        .withColumn(
            output_col,
            F.sum(output_col).over(
                local_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    offset_window = Window.partitionBy(*group_by).orderBy(_PARTITION_ID_COLUMN)
    spans_boundary = (F.row_number().over(offset_window) > 1) & F.col(
        "_first"
    ).eqNullSafe(F.lag("_last").over(offset_window))
    partition_stats = (
        partials.groupBy(*group_by, _PARTITION_ID_COLUMN)
        .agg(
            F.max(output_col).alias("_runs"),
            F.min_by(value_col, output_col).alias("_first"),
            F.max_by(value_col, output_col).alias("_last"),
        )
        .withColumn("_new_runs", F.col("_runs") - spans_boundary.cast("int"))
    )
    return _apply_partition_offsets(
        partials,
        partition_stats,
        group_by,
        {output_col: F.sum("_new_runs").over(offset_window) - F.col("_runs")},
    )


def order_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``keys`` in ascending order for stored outputs. Strings sort by code point."""
    return df.orderBy(*keys)
