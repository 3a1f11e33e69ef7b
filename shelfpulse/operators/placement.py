"""Stock allocation and rebalancing across a marketplace's warehouses, based on where sales ship from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.sums import total
from shelfpulse.functions.text import clean_code
from shelfpulse.operators.sales import is_sale
from shelfpulse.operators.stock import filter_snapshot
from shelfpulse.params import MAIN_MARKETPLACE, Period

_QUANTITY_COLUMNS = ("stock_qty", "sold_units")


def warehouse_units(stock: DataFrame, ledger: DataFrame, period: Period) -> DataFrame:
    """Sum the period's closing stock and units sold per item and main marketplace warehouse, floored at 0."""
    closing_stock = filter_snapshot(stock, period.end).filter(
        F.col("marketplace") == MAIN_MARKETPLACE
    )
    sales = ledger.filter(
        is_sale() & F.col("sale_date").between(period.start, period.end)
    )
    key_cols = clean_code("item_id").alias("item_id"), "warehouse"
    units = closing_stock.select(
        *key_cols, F.col("qty").alias("stock_qty")
    ).unionByName(
        sales.select(*key_cols, F.col("qty").alias("sold_units")),
        allowMissingColumns=True,
    )
    sums = (F.greatest(total(name), F.lit(0)).alias(name) for name in _QUANTITY_COLUMNS)
    return (
        units.filter("item_id != '' AND warehouse != ''")
        .groupBy("item_id", "warehouse")
        .agg(*sums)
    )


def allocate_stock(units: DataFrame) -> DataFrame:
    """Add a ``target_qty`` proportional to sales, and the ``surplus`` over it, to the :func:`warehouse_units` output.

    Uses the largest remainder method in exact arithmetic, breaking ties by warehouse in code point order, so each
    item's surpluses sum to 0. Items with no sales are not reallocated. Window partitions hold one row per warehouse.
    """
    item_window = Window.partitionBy("item_id")
    item_stock, item_sold = (
        F.sum(name).over(item_window) for name in _QUANTITY_COLUMNS
    )
    shares = units.withColumns(
        {
            "item_sold": item_sold,
            "claim": item_stock.cast("decimal(19, 0)") * F.col("sold_units"),
        }
    )
    shares = shares.withColumns(
        {
            "whole": F.expr("claim div nullif(item_sold, 0)"),
            "remainder": F.try_mod("claim", "item_sold"),
        }
    )
    remainder_rank = F.row_number().over(
        item_window.orderBy(F.desc("remainder"), "warehouse")
    )
    gets_extra_unit = remainder_rank <= F.sum(F.col("stock_qty") - F.col("whole")).over(
        item_window
    )
    allocation = shares.withColumn(
        "target_qty",
        F.coalesce(F.col("whole") + gets_extra_unit.cast("long"), "stock_qty"),
    )
    return allocation.selectExpr(
        *units.columns, "target_qty", "stock_qty - target_qty AS surplus"
    )


def plan_transfers(allocation: DataFrame) -> DataFrame:
    """Plan transfers to the :func:`allocate_stock` targets: ``item_id``, ``from_warehouse``, ``to_warehouse``, ``units``.

    Each item's surpluses and deficits are sorted separately, largest first, and matched by cumulative unit offset.
    This needs fewer transfers than there are warehouses and avoids a cross join between warehouses.
    """
    imbalances = allocation.filter("surplus != 0").selectExpr(
        "*", "surplus > 0 AS gives", "abs(surplus) AS units"
    )
    running_window = Window.partitionBy("item_id", "gives").orderBy(
        F.desc("units"), "warehouse"
    )
    offsets = imbalances.withColumn(
        "first_unit", F.sum("units").over(running_window) - F.col("units")
    )

    # A transfer begins at each source or destination warehouse's start offset and ends at the next offset.
    offset_window = Window.partitionBy("item_id").orderBy("first_unit", "gives")
    is_source = F.col("gives")
    total_surplus = F.sum(F.when(is_source, F.col("units"))).over(
        Window.partitionBy("item_id")
    )
    transfers = offsets.select(
        "item_id",
        F.last(F.when(is_source, F.col("warehouse")), ignorenulls=True)
        .over(offset_window)
        .alias("from_warehouse"),
        F.last(F.when(~is_source, F.col("warehouse")), ignorenulls=True)
        .over(offset_window)
        .alias("to_warehouse"),
        (
            F.coalesce(F.lead("first_unit").over(offset_window), total_surplus)
            - F.col("first_unit")
        ).alias("units"),
    )
    return transfers.filter("units > 0")
