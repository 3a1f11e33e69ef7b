"""The second marketplace's settlement operations and their order lines (postings)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.money import (
    VAT,
    Vat,
    ex_mixed_vat,
    ex_vat,
    is_reduced_rate,
    round_money,
)
from shelfpulse.functions.sums import coalesce_zero, total, totals
from shelfpulse.operators.joins import lookup_join, drop_null_keys
from shelfpulse.operators.ordering import running_sums

DELIVERED = "delivered"
RETURNED = "returned"
REVERSED = "reversed"
ACQUIRING, PROMOTION = "acquiring", "promotion"

LINE_SUM_COLUMNS = ("line_count", "reduced_lines", "goods_cost")

GroupBy = Sequence[Column | str]


def is_operation(*types: str) -> Column:
    return F.col("operation_type").isin(*types)


def goods_sign() -> Column:
    """Return 1 for deliveries, -1 for returns and reversals, and 0 for fees."""
    return (
        F.when(is_operation(DELIVERED), 1)
        .when(is_operation(RETURNED, REVERSED), -1)
        .otherwise(0)
    )


def get_order_line_metrics(postings: DataFrame, vat: Vat = VAT) -> DataFrame:
    """Return additive metrics per order line: line count, reduced-VAT line count and cost of goods."""
    return drop_null_keys(postings, "posting_id").select(
        "posting_id",
        "loaded_at",
        F.lit(1).cast("bigint").alias("line_count"),
        is_reduced_rate(F.col("vat"), vat).cast("bigint").alias("reduced_lines"),
        round_money(coalesce_zero(F.col("cost") * F.col("qty"))).alias("goods_cost"),
    )


def aggregate_posting_totals(postings: DataFrame, vat: Vat = VAT) -> DataFrame:
    """Sum the metrics from :func:`get_order_line_metrics` per posting."""
    return (
        get_order_line_metrics(postings, vat)
        .groupBy("posting_id")
        .agg(*totals(*LINE_SUM_COLUMNS))
    )


def all_lines_reduced_vat() -> Column:
    """Check whether all aggregated order lines have the reduced VAT rate. False for mixed rates or missing lines."""
    return F.coalesce(
        (F.col("line_count") > 0) & (F.col("reduced_lines") == F.col("line_count")),
        F.lit(False),
    )


def net_revenue(vat: Vat = VAT) -> Column:
    """Sum accruals excluding VAT. Expects settlements joined to the output of :func:`aggregate_posting_totals`."""
    return ex_mixed_vat(
        total("accrual", ~all_lines_reduced_vat()),
        total("accrual", all_lines_reduced_vat()),
        vat,
    )


def get_first_deliveries(settlements: DataFrame) -> DataFrame:
    """Return one row per delivered posting, with its earliest delivery load time as ``delivered_at``."""
    deliveries = drop_null_keys(
        settlements.filter(is_operation(DELIVERED)), "posting_id"
    )
    return deliveries.groupBy("posting_id").agg(
        F.min("loaded_at").alias("delivered_at")
    )


def settlement_net_units(settlements: DataFrame, by: GroupBy) -> DataFrame:
    """Compute net deliveries two ways: by the finance formula, where fees also count as -1, and for goods only."""
    delivery_count = F.count_if(is_operation(DELIVERED))
    return settlements.groupBy(*by).agg(
        delivery_count.alias("deliveries"),
        (delivery_count - (F.count("*") - delivery_count)).alias("net_units"),
        total(goods_sign()).alias("goods_net_units"),
    )


def revenue_ex_vat(
    settlements: DataFrame, postings: DataFrame, by: GroupBy, vat: Vat = VAT
) -> DataFrame:
    """Compute revenue with and without VAT. Operations whose order lines have not arrived use the standard rate."""
    joined = lookup_join(
        settlements, aggregate_posting_totals(postings, vat), "posting_id"
    )
    return joined.groupBy(*by).agg(
        round_money(total("accrual")).alias("revenue_gross"),
        net_revenue(vat).alias("revenue_net"),
    )


def delivered_acquiring(settlements: DataFrame, by: GroupBy) -> DataFrame:
    """Aggregate card-acquiring fees for postings that were delivered at any time."""
    fees = lookup_join(
        settlements.filter(is_operation(ACQUIRING)),
        get_first_deliveries(settlements),
        "posting_id",
        "left_semi",
    )
    return fees.groupBy(*by).agg(
        F.count("*").alias("fee_count"),
        round_money(total("amount")).alias("fee_amount"),
    )


def promo_ex_vat(settlements: DataFrame, by: GroupBy, vat: Vat = VAT) -> DataFrame:
    """Compute promotion spend as a positive amount, with and without VAT."""
    spend = -total("amount")
    grouped = settlements.filter(is_operation(PROMOTION)).groupBy(*by)
    return grouped.agg(
        round_money(spend).alias("spend_gross"), ex_vat(spend, vat).alias("spend_net")
    )


def settlement_items(settlements: DataFrame, skus: DataFrame) -> DataFrame:
    """Explode operations into lines and join each line to its SKU's items and niche."""
    operation_cols = ["operation_type", "operation_date"]
    lines = settlements.select(
        "operation_id", *operation_cols, F.posexplode("skus").alias("line_no", "sku")
    )
    return lookup_join(lines, skus, "sku", "inner").select(
        "operation_id", "line_no", "item_id", "sku", *operation_cols, "niche"
    )


def aggregate_settled_units(settlements: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute net delivered ``units`` per SKU and item. Pre-aggregating by SKU avoids join skew from best sellers."""
    goods_operations = settlements.filter(is_operation(DELIVERED, RETURNED, REVERSED))
    lines = goods_operations.select(
        F.explode("skus").alias("sku"), goods_sign().alias("units")
    )
    return lookup_join(skus, lines.groupBy("sku").agg(*totals("units")), "sku", "inner")


def release_fees(fees: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add each fee's ``status`` and ``released_at``, the time by which both the fee and a delivery were loaded."""
    is_delivered = F.col("delivered_at").isNotNull()
    return lookup_join(fees, deliveries, "posting_id").withColumns(
        {
            "status": F.when(is_delivered, "released").otherwise("pending"),
            "released_at": F.when(
                is_delivered, F.greatest("loaded_at", "delivered_at")
            ),
        }
    )


def match_deliveries(
    deliveries: DataFrame, lines: DataFrame, tolerance: timedelta, vat: Vat = VAT
) -> DataFrame:
    """Derive each delivery's VAT rate and cost from its posting's order lines loaded within ``tolerance`` of it.

    Uses a sweep line per posting: each row from :func:`get_order_line_metrics` is added ``tolerance`` before
    its load time and subtracted ``tolerance`` after, and each delivery reads the running sums. This avoids a
    many-to-many range join between deliveries and lines.
    """
    start_phase, read_phase, end_phase = range(3)

    def build_line_events(phase: int, sign: int) -> DataFrame:
        deltas = ((F.col(name) * sign).alias(name) for name in LINE_SUM_COLUMNS)
        event_time = F.col("loaded_at") - F.lit(sign * tolerance)
        return lines.select(
            "posting_id",
            event_time.alias("loaded_at"),
            F.lit(phase).alias("phase"),
            *deltas,
        )

    delivery_events = deliveries.select(
        "operation_id", "posting_id", "loaded_at", F.lit(read_phase).alias("phase")
    )
    events = (
        build_line_events(start_phase, 1)
        .unionByName(build_line_events(end_phase, -1))
        .unionByName(delivery_events, allowMissingColumns=True)
    )
    running_totals = running_sums(
        events, ["posting_id"], ["loaded_at", "phase", "operation_id"], LINE_SUM_COLUMNS
    )
    return running_totals.filter(F.col("phase") == read_phase).select(
        "operation_id",
        "posting_id",
        "loaded_at",
        "line_count",
        F.when(F.col("line_count") > 0, round_money(F.col("goods_cost"))).alias(
            "goods_cost"
        ),
        F.when(all_lines_reduced_vat(), vat.reduced_pct)
        .otherwise(vat.standard_pct)
        .alias("vat_pct"),
    )
