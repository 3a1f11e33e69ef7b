"""Click-through, conversion and coverage rates, and their bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.functions.sums import coalesce_zero

LOW, MID, HIGH = "low", "mid", "high"


def safe_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded ratio, or null if the divisor is zero or null."""
    return F.try_divide(numerator, divisor)


def safe_ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded ratio, or 0 if the divisor is zero or null."""
    return coalesce_zero(safe_divide(numerator, divisor))


def item_rates() -> dict[str, Column]:
    """Compute ``ctr`` and ``cr`` for a single item or listing. Rates are 0 when there is no traffic."""
    return {
        "ctr": safe_ratio("clicks", "impressions"),
        "cr": safe_ratio("orders", "clicks"),
    }


def pooled_rates(suffix: str = "") -> dict[str, Column]:
    """Compute ``ctr`` and ``cr`` from aggregated counts. Rates are null when there is no traffic."""
    return {
        f"ctr{suffix}": safe_divide("clicks", "impressions"),
        f"cr{suffix}": safe_divide("orders", "clicks"),
    }


def rate_pct(numerator: Column | str, divisor: Column | str) -> Column:
    """Return an uncapped percentage to two decimal places, with 0 for a zero divisor and null on overflow.

    Uses decimal division because doubles round ties such as 14.375 incorrectly.
    """
    decimal_numerator, decimal_divisor = (
        coalesce_zero(col).cast("decimal(19,0)") for col in (numerator, divisor)
    )
    return coalesce_zero(
        F.try_divide(decimal_numerator * 100, decimal_divisor)
    ).try_cast("decimal(9,2)")


def coverage_pct(stocked_sizes: Column | str, catalog_sizes: Column | str) -> Column:
    """Return the percentage of an item's sizes in stock. Can exceed 100 if stock has sizes missing from the catalog."""
    return rate_pct(stocked_sizes, catalog_sizes)


def rate_band(rate: Column, benchmark: Column, factor: float) -> Column:
    """Return 'low' below ``benchmark * factor``, 'mid' below ``benchmark``, else 'high'; null for a null benchmark."""
    return (
        F.when(rate < benchmark * factor, LOW)
        .when(rate < benchmark, MID)
        .when(benchmark.isNotNull(), HIGH)
    )
