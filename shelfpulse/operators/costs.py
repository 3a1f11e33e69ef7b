"""Derive unit costs from a source that arrives in overlapping loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.money import VAT, Vat
from shelfpulse.functions.text import clean_code
from shelfpulse.operators.joins import broadcast_if_small, lookup_join, drop_null_keys
from shelfpulse.workspace import materialize

COST_DAY_KEYS = ("partner", "dt")


def _has_net_cost() -> Column:
    return F.col("cost_net") > 0


def net_cost(vat: Vat = VAT) -> Column:
    """Return the unrounded cost excluding VAT."""
    net_from_gross = F.col("cost_gross").cast("double") / float(vat.standard_factor)
    return F.when(_has_net_cost(), F.col("cost_net").cast("double")).otherwise(
        net_from_gross
    )


def cost_with_vat(vat: Vat = VAT) -> Column:
    """Return the cost including VAT. Unlike :func:`net_cost`, this is an exact decimal and safe to sum."""
    return F.when(_has_net_cost(), F.col("cost_net") * vat.standard_factor).otherwise(
        F.col("cost_gross")
    )


def unit_cost(costs: DataFrame, partner: str, vat: Vat = VAT) -> DataFrame:
    """Return one marketplace's net unit costs, falling back to the gross cost with VAT removed."""
    source = (
        F.when(_has_net_cost(), "net")
        .when(F.col("cost_gross").isNotNull(), "gross")
        .otherwise("none")
    )
    return costs.filter(F.col("partner") == partner).select(
        clean_code("item_id").alias("item_id"),
        "dt",
        "loaded_at",
        net_cost(vat).alias("unit_cost"),
        source.alias("cost_source"),
    )


def latest_loads(costs: DataFrame) -> DataFrame:
    """Return the ``loaded_at`` and ``row_count`` of the latest load for each partner and day."""
    loads = (
        drop_null_keys(costs, *COST_DAY_KEYS)
        .groupBy(*COST_DAY_KEYS, "loaded_at")
        .agg(F.count("*").alias("row_count"))
    )
    return loads.groupBy(*COST_DAY_KEYS).agg(
        F.max("loaded_at").alias("loaded_at"),
        F.max_by("row_count", "loaded_at").alias("row_count"),
    )


def filter_by_loads(costs: DataFrame, loads: DataFrame) -> DataFrame:
    """Filter cost rows to the given :func:`latest_loads` and normalize their item ids."""
    matched = lookup_join(
        costs,
        broadcast_if_small(materialize(loads)),
        [*COST_DAY_KEYS, "loaded_at"],
        "left_semi",
    )
    return matched.withColumn("item_id", clean_code("item_id"))


def retain_cost_history(costs: DataFrame) -> DataFrame:
    """Keep the latest load per partner and day. A load overwrites the whole day, dropping any items it omits."""
    return filter_by_loads(costs, latest_loads(costs))


def item_cost(history: DataFrame, vat: Vat = VAT) -> DataFrame:
    """Compute the count, mean and maximum of costs excluding VAT, per partner and item."""
    cost_count = F.count(cost_with_vat(vat))
    mean_with_vat = F.try_divide(F.sum(cost_with_vat(vat)).cast("double"), cost_count)
    return (
        drop_null_keys(history, "item_id")
        .groupBy("partner", "item_id")
        .agg(
            cost_count.alias("cost_count"),
            (mean_with_vat / float(vat.standard_factor)).alias("avg_cost"),
            F.max(net_cost(vat)).alias("max_cost"),
        )
    )
