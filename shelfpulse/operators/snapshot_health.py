"""Completeness checks for warehouse stock snapshots, so that missing items are not reported as sold out.

A reload overwrites a snapshot unconditionally, and duplicate rows are summed. Truncated and duplicated exports
therefore raise no error, and can only be detected by comparison with the same warehouse's earlier snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfpulse.functions.sums import total
from shelfpulse.functions.text import clean_code
from shelfpulse.operators.joins import lookup_join, drop_null_keys
from shelfpulse.operators.tasks import repartition_by_keys
from shelfpulse.workspace import materialize

FIRST = "first"
PARTIAL = "partial"
DOUBLED = "doubled"
WHOLE = "whole"

HISTORY_SNAPSHOTS = 7
PARTIAL_PCT = 50
DOUBLED_PCT = 180

_SNAPSHOT_KEYS = ["marketplace", "dt"]
_WAREHOUSE_KEYS = ["marketplace", "warehouse"]


def _lower_median(column: Column, window: WindowSpec) -> Column:
    """Return the lower median of ``column`` over a bounded window, or null if the window has no values."""
    sorted_values = F.array_sort(F.collect_list(column).over(window))
    return F.get(sorted_values, F.floor((F.size(sorted_values) - 1) / 2).cast("int"))


def aggregate_warehouse_snapshots(stock: DataFrame) -> DataFrame:
    """Count rows, items and units per marketplace, warehouse and day, ignoring rows missing a date or item id."""
    valid_rows = (
        drop_null_keys(stock, "dt")
        .withColumn("item_id", clean_code("item_id"))
        .filter(F.col("item_id") != "")
    )
    return (
        repartition_by_keys(
            valid_rows, stock.count(), *_WAREHOUSE_KEYS, "dt", "item_id"
        )
        .groupBy(*_WAREHOUSE_KEYS, "dt")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("item_id").alias("item_count"),
            total("qty").alias("total_qty"),
        )
    )


def check_snapshot_health(
    stock: DataFrame,
    history: int = HISTORY_SNAPSHOTS,
    partial_pct: int = PARTIAL_PCT,
    doubled_pct: int = DOUBLED_PCT,
) -> DataFrame:
    """Add baseline counts, ``status`` and ``missed_after`` to the output of :func:`aggregate_warehouse_snapshots`.

    The baselines ``usual_rows`` and ``usual_items`` are medians over the warehouse's previous ``history`` snapshots,
    making them robust to a single bad day. A snapshot is partial if its item count is below ``partial_pct`` of the
    baseline; otherwise it is doubled if its rows per item reach ``doubled_pct`` of the baseline. ``missed_after``
    counts the consecutive marketplace snapshots after this one that are missing the warehouse. A null warehouse is
    treated as a separate warehouse.
    """
    if history < 1 or not 0 <= partial_pct <= 100 < doubled_pct:
        raise ValueError(
            "history must be at least 1, partial_pct within 0 to 100, and doubled_pct above 100"
        )
    snapshots = materialize(aggregate_warehouse_snapshots(stock))
    recency_rank = F.row_number().over(
        Window.partitionBy("marketplace").orderBy(F.desc("dt"))
    )
    snapshot_days = (
        snapshots.select(*_SNAPSHOT_KEYS)
        .distinct()
        .withColumn("countdown", recency_rank)
    )

    warehouse_window = Window.partitionBy(*_WAREHOUSE_KEYS).orderBy("dt")
    history_window = warehouse_window.rowsBetween(-history, -1)
    row_count = F.col("row_count")
    item_count = F.col("item_count")
    with_baselines = lookup_join(
        snapshots, snapshot_days, _SNAPSHOT_KEYS, match_nulls=True
    ).withColumns(
        {
            "usual_rows": _lower_median(row_count, history_window),
            "usual_items": _lower_median(item_count, history_window),
            "missed_after": F.col("countdown")
            - F.lead("countdown", default=0).over(warehouse_window)
            - 1,
        }
    )
    baseline_rows, baseline_items = (
        F.col(name).cast("decimal(19, 0)") for name in ("usual_rows", "usual_items")
    )
    status = (
        F.when(baseline_items.isNull(), FIRST)
        .when(100 * item_count < partial_pct * baseline_items, PARTIAL)
        .when(
            100 * baseline_items * row_count
            >= doubled_pct * baseline_rows * item_count,
            DOUBLED,
        )
        .otherwise(WHOLE)
    )
    return with_baselines.withColumn("status", status).drop("countdown")
