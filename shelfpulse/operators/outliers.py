"""Outlier detection: items that underperform their peers despite sufficient stock and traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.rates import LOW, item_rates, pooled_rates, rate_band
from shelfpulse.functions.sums import totals
from shelfpulse.operators.funnel import COUNTERS
from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.params import ReportParams
from shelfpulse.workspace import materialize

LOW_STOCK = "low_stock"
LOW_IMPRESSIONS = "low_impressions"
REVIEW = "review"
NORMAL = "normal"
UNDEFINED = "undefined"

VERDICT_INPUTS = (
    "item_id",
    "listing_id",
    "product_group",
    *COUNTERS,
    "stock_qty",
    "coverage_pct",
)
RATES = ("ctr", "cr")
BENCHMARKS = ("ctr_benchmark", "cr_benchmark")
LABELS = (
    "eligible",
    "verdict",
    "ctr_band",
    "cr_band",
    "group_verdict",
    "group_ctr_band",
    "group_cr_band",
)


def peer_group() -> Column:
    """Return the grouping key for peer comparison: the lowercased product group."""
    return F.lower("product_group").alias("peer_group")


def is_eligible() -> Column:
    return F.col("eligible") == 1


def is_flagged(verdict_col: str = "verdict") -> Column:
    return F.col(verdict_col).eqNullSafe(REVIEW)


def with_eligibility(metrics: DataFrame, params: ReportParams) -> DataFrame:
    """Add unrounded rates, the ``peer_group``, and eligibility based on the stock and traffic thresholds."""
    is_low_stock = (F.col("stock_qty") < params.min_stock) | (
        F.col("coverage_pct") < params.min_coverage_pct
    )
    reason = F.when(is_low_stock, LOW_STOCK).when(
        F.col("impressions") < params.min_impressions, LOW_IMPRESSIONS
    )
    return metrics.withColumns(
        {
            **item_rates(),
            "peer_group": peer_group(),
            "held_back": reason,
            "eligible": reason.isNull().cast("int"),
        }
    )


def benchmarks(metrics: DataFrame, group_by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute pooled rates (ratios of sums, not means of ratios) over the items marked ``eligible``."""
    sums = metrics.groupBy(*group_by).agg(
        F.count_if(is_eligible()).alias("eligible_count"),
        *totals(*COUNTERS, where=is_eligible()),
    )
    return sums.withColumns(pooled_rates("_benchmark"))


def with_global_benchmark(
    items: DataFrame, metrics: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the overall benchmarks of ``metrics`` to every item, computed per ``group_by`` key if given."""
    overall = benchmarks(metrics, group_by)
    if group_by:
        return lookup_join(
            items,
            broadcast_if_small(materialize(overall.select(*group_by, *BENCHMARKS))),
            group_by,
        )
    benchmark_struct = overall.select(F.struct(*BENCHMARKS)).scalar()
    return (
        items.withColumn("overall", benchmark_struct)
        .select("*", "overall.*")
        .drop("overall")
    )


def with_group_benchmark(
    items: DataFrame, metrics: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add peer group benchmarks to every item. Uses a join because a window cannot split a large group across tasks."""
    keys = [*group_by, "peer_group"]
    groups = benchmarks(metrics, keys).select(
        *keys, *(F.col(name).alias(f"group_{name}") for name in BENCHMARKS)
    )
    return lookup_join(items, groups, keys)


def _bands(prefix: str, factor: float) -> dict[str, Column]:
    return {
        f"{prefix}{rate}_band": rate_band(
            F.col(rate), F.col(f"{prefix}{rate}_benchmark"), factor
        )
        for rate in RATES
    }


def _verdict(prefix: str) -> Column:
    """Derive the verdict from the rate bands. It is null if either rate has no benchmark, even if the other is low."""
    ctr, cr = (F.col(f"{prefix}{rate}_band") for rate in RATES)
    return F.when(
        ctr.isNotNull() & cr.isNotNull(),
        F.when((ctr == LOW) | (cr == LOW), REVIEW).otherwise(NORMAL),
    )


def with_global_verdict(items: DataFrame, factor: float) -> DataFrame:
    """Add overall rate bands and a verdict to all items. For ineligible items, the verdict is the exclusion reason."""
    return items.withColumns(_bands("", factor)).withColumn(
        "verdict", F.coalesce("held_back", _verdict(""))
    )


def with_group_bands(items: DataFrame, factor: float) -> DataFrame:
    """Add rate bands relative to each item's peer group benchmarks."""
    return items.withColumns(_bands("group_", factor))


def group_verdict(items: DataFrame, factor: float) -> DataFrame:
    """Add the peer group verdict. Unlike the overall verdict, it is also computed for ineligible items."""
    return with_group_bands(items, factor).withColumn(
        "group_verdict", _verdict("group_")
    )


def item_verdicts(
    metrics: DataFrame,
    params: ReportParams,
    group_by: Sequence[str] = (),
    in_groups: bool = True,
) -> DataFrame:
    """Add rates, benchmarks, bands and verdicts to base metrics. Each ``group_by`` key is a separate report.

    The metrics are materialized because both the item rows and the benchmarks read them. If ``in_groups``
    is false, items are compared only with the overall benchmarks, which saves a join.
    """
    base = materialize(with_eligibility(metrics, params))
    items = (
        group_verdict(with_group_benchmark(base, base, group_by), params.outlier_factor)
        if in_groups
        else base
    )
    return with_global_verdict(
        with_global_benchmark(items, base, group_by), params.outlier_factor
    )


def peer_benchmarks(metrics: DataFrame) -> DataFrame:
    """Return the overall and peer group benchmarks as one table. Both come from the same shuffle."""
    groups = benchmarks(metrics, [peer_group()])
    overall = groups.agg(*totals("eligible_count", *COUNTERS)).withColumns(
        pooled_rates("_benchmark")
    )
    return overall.select(
        F.lit("overall").alias("scope"), F.lit("").alias("peer_group"), "*"
    ).unionByName(groups.withColumn("scope", F.lit("group")))
