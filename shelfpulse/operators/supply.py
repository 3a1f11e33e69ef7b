"""Stock in the retailer's own depots, inbound marketplace transfers, and replenishment metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.rates import safe_divide
from shelfpulse.functions.sums import coalesce_zero, total, totals
from shelfpulse.functions.text import SMALL_COUNT_PATTERN, clean_code, is_full_match
from shelfpulse.operators.assortment import catalog_size_count, item_variants
from shelfpulse.operators.joins import lookup_join, zero_fill
from shelfpulse.sources.sheets import (
    DEPOT_STOCK,
    INBOUND,
    filter_files_by_kind,
    sheet_field,
    parse_sheet_lines,
)

FIRST_DEPOT_FIELD, DEPOTS = 4, 7
DEPOT_QUANTITY_PATTERN = rf"[+-]?{SMALL_COUNT_PATTERN}(\.[0-9]+)?"


def _unpivot_depot_cells(files: DataFrame) -> DataFrame:
    """Unpivot each line with an item id into one row per ``depot``. ``is_bad`` flags a malformed ``qty``."""
    keys = {
        "item_id": clean_code(sheet_field(1)),
        "size": clean_code(sheet_field(2)),
        "stock_type": sheet_field(3),
    }
    lines = (
        parse_sheet_lines(filter_files_by_kind(files, DEPOT_STOCK))
        .withColumns(keys)
        .filter(F.col("item_id") != "")
    )
    cells = F.array(
        *(
            F.trim(sheet_field(FIRST_DEPOT_FIELD + depot_index))
            for depot_index in range(DEPOTS)
        )
    )
    cell = F.col("cell")
    return (
        lines.select(*keys, F.posexplode(cells).alias("depot", "cell"))
        .withColumn("depot", F.concat(F.lit("wh"), F.col("depot") + 1))
        .withColumn(
            "qty",
            F.when(
                (cell != "") & is_full_match(cell, DEPOT_QUANTITY_PATTERN),
                cell.try_cast("double"),
            ),
        )
        .withColumn("is_bad", F.col("qty").isNull() & (cell != ""))
    )


def _depot_totals() -> list[Column]:
    return [total("qty").alias("depot_qty"), F.count_if("is_bad").alias("bad_cells")]


def aggregate_depot_stock(
    files: DataFrame, by: Sequence[str] = ("item_id",)
) -> DataFrame:
    """Sum ``depot_qty`` across depots per item, or item and size. Malformed cells add 0 and count in ``bad_cells``."""
    return _unpivot_depot_cells(files).groupBy(*by).agg(*_depot_totals())


def depot_stock_by_type(files: DataFrame) -> DataFrame:
    """Aggregate stock per depot and storage type, including the count of distinct items with a positive quantity."""
    depot_qty, bad_cells = _depot_totals()
    item_count = F.count_distinct(F.when(F.col("qty") > 0, F.col("item_id"))).alias(
        "item_count"
    )
    return (
        _unpivot_depot_cells(files)
        .groupBy("depot", "stock_type")
        .agg(depot_qty, item_count, bad_cells)
    )


def parse_inbound_lines(files: DataFrame) -> DataFrame:
    """Parse in-transit transfers with their ``snapshot_at``. Snapshots overlap, so never sum across them."""
    raw_qty = sheet_field(6)
    return parse_sheet_lines(filter_files_by_kind(files, INBOUND)).select(
        F.col("dropped_at").alias("snapshot_at"),
        sheet_field(2).alias("region"),
        sheet_field(3).alias("marketplace"),
        clean_code(sheet_field(4)).alias("item_id"),
        coalesce_zero(
            F.when(
                is_full_match(raw_qty, SMALL_COUNT_PATTERN), raw_qty.try_cast("bigint")
            )
        ).alias("qty"),
    )


def inbound_share(lines: DataFrame) -> DataFrame:
    """Compute each destination region's share of the units in its snapshot."""
    region_totals = lines.groupBy("snapshot_at", "region").agg(*totals("qty"))
    snapshot_totals = region_totals.groupBy("snapshot_at").agg(
        F.sum("qty").alias("snapshot_qty")
    )
    joined = lookup_join(
        region_totals, snapshot_totals, "snapshot_at", match_nulls=True
    )
    return joined.select(
        "snapshot_at",
        "region",
        "qty",
        safe_divide("qty", "snapshot_qty").alias("share"),
    )


def get_latest_inbound(files: DataFrame, marketplace: str) -> DataFrame:
    """Return ``inbound_qty`` per item from the latest snapshot, even if that snapshot is empty."""
    latest_snapshot_at = (
        filter_files_by_kind(files, INBOUND).agg(F.max("dropped_at")).scalar()
    )
    lines = parse_inbound_lines(
        files.filter(F.col("dropped_at") == latest_snapshot_at)
    ).filter(F.col("marketplace") == marketplace)
    return lines.groupBy("item_id").agg(total("qty").alias("inbound_qty"))


def stock_days_of_cover(
    metrics: DataFrame, inbound: DataFrame, depot_stock: DataFrame, period_days: int
) -> DataFrame:
    """Compute days of cover for marketplace stock at the period's order rate, with and without inbound stock."""
    joined = metrics.join(inbound, "item_id", "left").join(
        depot_stock, "item_id", "left"
    )
    orders = F.when(F.col("orders") > 0, F.col("orders"))
    return zero_fill(joined, ["inbound_qty", "depot_qty"]).select(
        "item_id",
        "orders",
        "stock_qty",
        "inbound_qty",
        "depot_qty",
        safe_divide(F.col("stock_qty") * period_days, orders).alias("days_of_cover"),
        safe_divide(
            (F.col("stock_qty") + F.col("inbound_qty")) * period_days, orders
        ).alias("days_with_inbound"),
    )


def missing_sizes(
    metrics: DataFrame,
    sizes: DataFrame,
    stock: DataFrame,
    depot_stock: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return active items' out-of-stock catalog sizes on ``as_of``, with last in-stock date and depot quantity."""
    variant_keys = ["item_id", "size"]
    size_counts = catalog_size_count(sizes, one_size_allowance=False)
    items = metrics.select("item_id", "impressions").join(size_counts, "item_id")
    expected_variants = item_variants(items, sizes).filter(
        (F.col("size") != "") | (F.col("catalog_sizes") == 0)
    )
    last_stocked = (
        stock.filter((F.col("qty") > 0) & (F.col("dt") <= as_of))
        .groupBy("item_id", F.coalesce("size", F.lit("")).alias("size"))
        .agg(F.max("dt").alias("last_in_stock"))
    )
    out_of_stock = expected_variants.join(last_stocked, variant_keys, "left").filter(
        ~F.col("last_in_stock").eqNullSafe(as_of)
    )
    return out_of_stock.join(depot_stock, variant_keys, "left").select(
        *variant_keys,
        "impressions",
        "last_in_stock",
        coalesce_zero("depot_qty").alias("depot_qty"),
    )
