"""Compute peer group benchmarks by iteratively trimming outliers until convergence."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.rates import pooled_rates
from shelfpulse.functions.sums import totals
from shelfpulse.operators.funnel import COUNTERS
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.outliers import BENCHMARKS, RATES
from shelfpulse.workspace import materialize

_FLOOR_COLUMNS = [f"{rate}_floor" for rate in RATES]


def _is_below_benchmark(step: Column, factor: float) -> Column:
    """Check if ``ctr`` or ``cr`` is below ``factor`` times its benchmark in ``step``; false if any input is null."""
    ctr_low, cr_low = (
        F.col(rate) < step[f"{rate}_benchmark"] * factor for rate in RATES
    )
    return ctr_low.isNotNull() & cr_low.isNotNull() & (ctr_low | cr_low)


def _trim_once(remaining: DataFrame, iteration: int, factor: float) -> DataFrame:
    """Run one iteration, returning each group's benchmarks, updated floors and whether any outliers remain."""
    floors = {
        f"{rate}_floor": F.greatest(
            f"{rate}_floor", F.col(f"{rate}_benchmark") * factor
        )
        for rate in RATES
    }
    return (
        remaining.groupBy("peer_group", *_FLOOR_COLUMNS)
        .agg(*totals(*COUNTERS), *(F.min(rate).alias(rate) for rate in RATES))
        .withColumns(pooled_rates("_benchmark"))
        .withColumns(
            {**floors, "step": F.struct(F.lit(iteration).alias("number"), *BENCHMARKS)}
        )
        .select(
            "peer_group",
            "step",
            *_FLOOR_COLUMNS,
            _is_below_benchmark(F.col("step"), factor).alias("unsettled"),
        )
    )


def trimmed_benchmarks(eligible: DataFrame, factor: float) -> DataFrame:
    """Return each eligible item with the iteration that removed it, if any, and its group's final benchmarks.

    An item is retained while its rates meet the highest thresholds so far. Each iteration therefore stores only
    two floors per group instead of rewriting the items, and skips groups that have already converged.
    """
    items = materialize(eligible.select("item_id", "peer_group", *COUNTERS, *RATES))
    remaining = items.withColumns(dict.fromkeys(_FLOOR_COLUMNS, F.lit(float("-inf"))))
    meets_floors = (F.col("ctr") >= F.col("ctr_floor")) & (
        F.col("cr") >= F.col("cr_floor")
    )
    steps = []
    for iteration in count(1):
        steps.append(materialize(_trim_once(remaining, iteration, factor)))
        unconverged = (
            steps[-1].filter("unsettled").select("peer_group", *_FLOOR_COLUMNS)
        )
        if unconverged.isEmpty():
            break
        remaining = lookup_join(
            items, unconverged, "peer_group", "inner", where=meets_floors
        )

    by_group = reduce(DataFrame.union, steps).groupBy("peer_group")
    # Negative counts can cause all of a group's items to be trimmed. It never converges and has no final benchmarks.
    converged_step = F.max(F.when(~F.col("unsettled"), F.col("step")))
    step_history = by_group.agg(
        F.sort_array(F.collect_list("step")).alias("steps"),
        converged_step.alias("final"),
    )
    removal_step = F.get(
        F.filter("steps", lambda step: _is_below_benchmark(step, factor)), 0
    )
    return lookup_join(items, step_history, "peer_group").select(
        "item_id",
        "peer_group",
        removal_step["number"].alias("removed_round"),
        *(f"final.{name}" for name in BENCHMARKS),
    )
