"""Daily stock snapshots. Quantities are semi-additive: sum them within a day, never across days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.sums import total
from shelfpulse.functions.text import clean_code
from shelfpulse.operators.funnel import listing_traffic
from shelfpulse.operators.joins import lookup_join, prefilter_by_keys, drop_null_keys
from shelfpulse.workspace import materialize


def clean_stock(stock: DataFrame, marketplace: str | None = None) -> DataFrame:
    """Drop rows with a null item id or date, normalize item ids and sizes, and optionally filter by marketplace."""
    if marketplace is not None:
        stock = stock.filter(F.col("marketplace") == marketplace)
    return drop_null_keys(stock, "item_id", "dt").withColumns(
        {"item_id": clean_code("item_id"), "size": clean_code("size")}
    )


def filter_snapshot(stock: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the snapshot for ``snapshot_date``, with no fallback to an earlier one."""
    return stock.filter(F.col("dt") == snapshot_date)


def aggregate_stock_levels(
    snapshot: DataFrame, by: Sequence[str] = (), flags: Sequence[str] = ()
) -> DataFrame:
    """Aggregate units and size counts per item and ``by``. Each of ``flags`` is set if any row has it set.

    ``listed_sizes`` counts non-blank sizes regardless of quantity, and ``stocked_sizes`` counts those in stock;
    both treat an item without sizes as one size. ``stocked_labels`` has no such fallback and counts a blank
    label like any other size. Pre-aggregated input must include ``rows_with_units``.
    """
    is_positive = (
        F.col("rows_with_units" if "rows_with_units" in snapshot.columns else "qty") > 0
    )
    flag_aggs = [F.max(flag).alias(flag) for flag in flags]
    sizes = snapshot.groupBy(*by, "item_id", "size")
    sizes = sizes.agg(
        F.sum("qty").alias("qty"),
        (F.count_if(is_positive) > 0).alias("has_units"),
        *flag_aggs,
    )
    has_size = F.col("size") != ""
    has_units = F.col("has_units")
    return sizes.groupBy(*by, "item_id").agg(
        total("qty").alias("stock_qty"),
        F.greatest(F.count_if(has_size), F.lit(1)).alias("listed_sizes"),
        F.greatest(
            F.count_if(has_size & has_units), F.max(has_units.cast("int"))
        ).alias("stocked_sizes"),
        F.count(F.when(has_units, F.col("size"))).alias("stocked_labels"),
        *flag_aggs,
    )


def closing_stock(
    stock: DataFrame, snapshot_date: date, by: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`aggregate_stock_levels` to a single day's snapshot."""
    return aggregate_stock_levels(filter_snapshot(stock, snapshot_date), by)


def latest_stock(levels: DataFrame) -> DataFrame:
    """Return the latest ``dt`` and that day's total ``stock_qty`` per marketplace and item.

    The output is also valid input, so results from separate batches can be merged by applying this again.
    """
    daily_stock = levels.groupBy("marketplace", "item_id", "dt").agg(
        total("stock_qty").alias("stock_qty")
    )
    return daily_stock.groupBy("marketplace", "item_id").agg(
        F.max("dt").alias("dt"), F.max_by("stock_qty", "dt").alias("stock_qty")
    )


def stockout_spells(stock: DataFrame, marketplace: str) -> DataFrame:
    """Find intervals of consecutive snapshot days when an item was out of stock, after its first day in stock.

    Intervals are derived from the gaps between successive in-stock days, avoiding a cross join of items and
    dates. The snapshot calendar is a single array, and each window partition has at most one row per day.
    """
    snapshot_days = (
        stock.filter(F.col("marketplace") == marketplace).select("dt").distinct()
    )
    calendar = snapshot_days.agg(F.sort_array(F.collect_list("dt"))).scalar()
    daily_stock = (
        clean_stock(stock, marketplace)
        .groupBy("item_id", "dt")
        .agg(F.sum("qty").alias("qty"))
    )
    in_stock = daily_stock.filter(F.col("qty") > 0)
    gaps = in_stock.select(
        "item_id",
        "dt",
        F.lead("dt").over(Window.partitionBy("item_id").orderBy("dt")).alias("back_on"),
    ).filter(~F.col("back_on").eqNullSafe(F.date_add("dt", 1)))

    days = F.col("days")
    indexed_gaps = gaps.withColumn("days", calendar).withColumns(
        {
            "first_no": (F.array_position(days, F.col("dt")) + 1).cast("int"),
            "last_no": F.coalesce(
                F.array_position(days, F.col("back_on")) - 1, F.array_size(days)
            ).cast("int"),
        }
    )
    return indexed_gaps.filter(F.col("first_no") <= F.col("last_no")).select(
        "item_id",
        F.try_element_at(days, "first_no").alias("first_day"),
        F.try_element_at(days, "last_no").alias("last_day"),
        (F.col("last_no") - F.col("first_no") + 1).alias("snapshot_days"),
        F.col("back_on").isNull().alias("ongoing"),
    )


def add_interval_impressions(
    intervals: DataFrame, primary_listings: DataFrame, funnel: DataFrame
) -> DataFrame:
    """Add the total impressions of the item's primary listing during each interval."""
    listing_intervals = materialize(intervals.join(primary_listings, "item_id", "left"))
    daily_traffic = listing_traffic(
        prefilter_by_keys(funnel, listing_intervals, "listing_id"), ["dt"]
    )
    in_interval = F.col("dt").between(F.col("first_day"), F.col("last_day"))
    interval_traffic = lookup_join(
        listing_intervals, daily_traffic, "listing_id", where=in_interval
    )
    return interval_traffic.groupBy(*intervals.columns).agg(
        total("impressions").alias("impressions")
    )
