"""Sensitivity analysis for the report's eligibility and review thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.rates import item_rates, pooled_rates
from shelfpulse.functions.sums import totals
from shelfpulse.operators.funnel import COUNTERS
from shelfpulse.operators.joins import zero_fill
from shelfpulse.operators.outliers import BENCHMARKS
from shelfpulse.sources.frames import create_local_df
from shelfpulse.sources.schemas import INT, columns
from shelfpulse.workspace import materialize

METRIC_BY_THRESHOLD = {
    "min_stock": "stock_qty",
    "min_coverage_pct": "coverage_pct",
    "min_impressions": "impressions",
}
THRESHOLDS = {
    "min_stock": (5, 10, 20),
    "min_coverage_pct": (10, 20, 40),
    "min_impressions": (600, 1200, 2400),
}
FACTORS_PCT = (25, 50)


def _explode_passed_thresholds(
    items: DataFrame, thresholds: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Emit one row per item and threshold combination it meets. These rows are aggregated before any shuffle."""
    for name, metric in METRIC_BY_THRESHOLD.items():
        below_threshold = F.coalesce(F.col(metric) < F.col(name), F.lit(False))
        items = items.withColumn(name, F.explode(F.lit(list(thresholds[name])))).filter(
            ~below_threshold
        )
    return items


def sweep_thresholds(
    metrics: DataFrame,
    thresholds: Mapping[str, Sequence[int]] = THRESHOLDS,
    factors_pct: Sequence[int] = FACTORS_PCT,
) -> DataFrame:
    """Compute eligible counts, flagged counts and benchmarks for every parameter combination, in two passes."""
    threshold_cols = list(METRIC_BY_THRESHOLD)
    param_cols = [*threshold_cols, "factor_pct"]
    items = materialize(
        metrics.select(*COUNTERS, "stock_qty", "coverage_pct").withColumns(item_rates())
    )
    eligible = _explode_passed_thresholds(items, thresholds)
    benchmarks = (
        eligible.groupBy(*threshold_cols)
        .agg(*totals(*COUNTERS))
        .withColumns(pooled_rates("_benchmark"))
    )

    factor = F.col("factor_pct") / 100
    has_low_rate = (F.col("ctr") < F.col("ctr_benchmark") * factor) | (
        F.col("cr") < F.col("cr_benchmark") * factor
    )
    needs_review = (
        has_low_rate
        & F.col("ctr_benchmark").isNotNull()
        & F.col("cr_benchmark").isNotNull()
    )
    # Safe to broadcast: there is one benchmark row per threshold combination, regardless of item count.
    results = (
        eligible.join(
            F.broadcast(benchmarks.select(*threshold_cols, *BENCHMARKS)), threshold_cols
        )
        .withColumn("factor_pct", F.explode(F.lit(list(factors_pct))))
        .groupBy(*param_cols, *BENCHMARKS)
        .agg(
            F.count("*").alias("eligible_count"),
            F.count_if(needs_review).alias("review_count"),
        )
    )
    combinations = product(*(thresholds[name] for name in threshold_cols), factors_pct)
    param_grid = create_local_df(
        metrics.sparkSession, combinations, columns(**dict.fromkeys(param_cols, INT))
    )
    count_cols = ["eligible_count", "review_count"]
    return zero_fill(param_grid.join(results, param_cols, "left"), count_cols).select(
        *param_cols, *count_cols, *BENCHMARKS
    )
