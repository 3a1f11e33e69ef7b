"""A click-through benchmark with one factor per product group and one per brand.

The factors are estimated by iterative proportional fitting, which alternately rescales groups and brands until
their expected clicks match their observed totals. Steps are over-relaxed where that is safe; see Thibault et
al., "Overrelaxed Sinkhorn-Knopp Algorithm for Regularized Optimal Transport" (2017).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.rates import safe_divide
from shelfpulse.functions.sums import totals
from shelfpulse.operators.joins import lookup_join
from shelfpulse.workspace import Scratch

FACTORS = {"peer_group": "group_factor", "brand": "brand_factor"}
# Relaxation exponents for the iterations between convergence checks. The last is unrelaxed to damp overshoot.
RELAXATION = (1.5, 1.5, 1.5, 1.0)
# Over-relaxing a correction larger than this could make the fit worse.
MAX_RELAXED_CORRECTION = 10.0
# The fit fails after this many convergence checks. It usually needs only a few.
MAX_CHECKS = 1000

Factors = dict[str, DataFrame]


def _expected_clicks() -> Column:
    return F.col("impressions") * F.col("group_factor") * F.col("brand_factor")


def _marginal_totals(cells: DataFrame, factors: Factors, dimension: str) -> DataFrame:
    """Return each group's or brand's factor with its observed ``clicks`` and currently ``expected`` clicks."""
    [other_dimension] = FACTORS.keys() - {dimension}
    exposure = F.sum(F.col("impressions") * F.col(FACTORS[other_dimension])).alias(
        "exposure"
    )
    marginals = (
        lookup_join(cells, factors[other_dimension], other_dimension, match_nulls=True)
        .groupBy(dimension)
        .agg(*totals("clicks"), exposure)
    )
    joined = lookup_join(marginals, factors[dimension], dimension, match_nulls=True)
    return joined.withColumn("expected", F.col("exposure") * F.col(FACTORS[dimension]))


def _update_factors(
    cells: DataFrame, factors: Factors, exponent: float, scratch: Scratch
) -> None:
    correction = safe_divide("clicks", "expected")
    step = F.when(
        correction <= MAX_RELAXED_CORRECTION, F.pow(correction, exponent)
    ).otherwise(correction)
    for dimension, factor_col in FACTORS.items():
        rescaled = (F.col(factor_col) * F.coalesce(step, F.lit(1.0))).alias(factor_col)
        factors[dimension] = scratch.store(
            _marginal_totals(cells, factors, dimension).select(dimension, rescaled),
            replacing=factors[dimension],
        )


def _groups_converged(
    cells: DataFrame, factors: Factors, tolerance: float, abs_tolerance: float
) -> bool:
    """Check convergence for groups only, since brands were rescaled last and fit exactly."""
    max_error = F.greatest(F.col("clicks") * tolerance, F.lit(abs_tolerance))
    return (
        _marginal_totals(cells, factors, "peer_group")
        .filter(F.abs(F.col("expected") - F.col("clicks")) > max_error)
        .isEmpty()
    )


def _fit_factors(
    cells: DataFrame, tolerance: float, abs_tolerance: float, scratch: Scratch
) -> Factors:
    """Update the factors until they converge. Only the two factor tables are rewritten; ``cells`` is unchanged."""
    factors = {
        dimension: scratch.store(
            cells.select(dimension, F.lit(1.0).alias(factor_col)).distinct()
        )
        for dimension, factor_col in FACTORS.items()
    }
    _update_factors(cells, factors, 1.0, scratch)
    for _ in range(MAX_CHECKS):
        if _groups_converged(cells, factors, tolerance, abs_tolerance):
            return factors
        for exponent in RELAXATION:
            _update_factors(cells, factors, exponent, scratch)
    raise RuntimeError(
        f"the factors did not come within {tolerance} of the clicks; try a wider tolerance"
    )


def ctr_group_brand_fit(
    eligible_items: DataFrame, tolerance: float = 0.004, abs_tolerance: float = 0.4
) -> DataFrame:
    """Estimate each item's ``expected_clicks``.

    Group and brand totals are within the relative ``tolerance`` or ``abs_tolerance`` clicks, whichever is larger.
    The fit runs on cells: one row per observed (group, brand) pair, regardless of its number of items.
    """
    scratch = Scratch(eligible_items.sparkSession, "brand-fit")
    valid_items = eligible_items.filter(
        (F.col("clicks") >= 0) & (F.col("impressions") > 0)
    )
    items = scratch.store(
        valid_items.select("item_id", *FACTORS, "impressions", "clicks")
    )
    cells = scratch.store(items.groupBy(*FACTORS).agg(*totals("impressions", "clicks")))
    for dimension, factors in _fit_factors(
        cells, tolerance, abs_tolerance, scratch
    ).items():
        items = lookup_join(items, factors, dimension, match_nulls=True)
    return items.withColumn("expected_clicks", _expected_clicks())
