"""Resample sources to target weights using entropy balancing.

Among all sampling rates that meet each source's target word count with at most ``max_copies`` per document, entropy
balancing selects those closest in relative entropy to a uniform rate of 1. The rates have the form
``min(max_copies, exp(tilt * size))``, with one tilt parameter per source. The tilts are found by Newton's method,
minimising a convex dual whose gradient is the sampled word count minus the target. See Hainmueller, "Entropy Balancing
for Causal Effects" (2012). Both upsampling and downsampling affect a source's long documents the most.

Each Newton step is one aggregation over document counts by source and size. Per-source state stays in DataFrames, so
any number of sources is supported, even if one holds most of the corpus. The solution has one row per source, from
which each document's copy count is derived, so no text is shuffled.

Size is the word count, which is 0 for null text. Empty documents do not count toward a target and are kept once.
Null is treated as a regular source. A source without a positive weight is allocated no words. Duplicate rows and rows
with null ids are treated as separate documents. Sampling is hash-based, so reruns are deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.rows import WORD_PATTERN, with_row_key, text_of
from shelfpulse.operators.joins import broadcast_if_small, is_broadcastable, lookup_join
from shelfpulse.operators.ordering import number_rows, running_sums
from shelfpulse.workspace import Scratch

MAX_COPIES = 3
TOLERANCE = 1e-7
MAX_NEWTON_STEPS = 100


def assign_round_robin_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    ranked = number_rows(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "rank"
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        weights[((F.col("rank") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from sources that reach their capacity."""
    weight = F.col("weight")
    capacity = F.when(F.col("weight") > 0, max_copies * F.col("source_size")).otherwise(
        0
    )
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, capacity.cast("double"))
            )
        words_per_weight = next_estimate


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    return (
        F.when(F.col("size") == 0, 1.0)
        .when(F.col("target") == 0, 0.0)
        .when(
            (exponent >= math.log(max_copies))
            | (F.col("target") >= max_copies * F.col("source_size")),
            max_copies,
        )
        .otherwise(F.exp(exponent))
    )


def _initialize_tilts(targets: DataFrame) -> DataFrame:
    """Estimate each source's tilt, bracketing the solution by the tilts for its shortest and longest documents."""
    log_ratio = F.coalesce(F.log(F.try_divide("target", "source_size")), F.lit(0.0))
    tilt, *bounds = (
        log_ratio / F.coalesce(size_col, F.lit(1))
        for size_col in ("typical", "shortest", "longest")
    )
    bracket = F.least(*bounds).alias("low"), F.greatest(*bounds).alias("high")
    return targets.select(
        "source", "source_size", "target", tilt.alias("tilt"), *bracket
    )


def _newton_step(
    size_counts: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Apply one Newton step per source, falling back to geometric bisection if the step leaves the bracket.

    Sources share no documents, so the Hessian is diagonal.
    """
    rate = _sampling_rate(max_copies)
    words = F.col("docs") * F.col("size")
    tilt = F.col("tilt")
    totals = (
        lookup_join(size_counts, tilts, "source", match_nulls=True)
        .groupBy(*tilts.columns)
        .agg(
            (F.sum(rate * words) - F.col("target")).alias("gradient"),
            F.sum(F.when(rate < max_copies, rate * words * F.col("size"))).alias(
                "hessian"
            ),
            F.sum(F.floor(rate) * words).alias("whole_words"),
        )
    )
    low = F.when(F.col("gradient") < 0, tilt).otherwise(F.col("low"))
    high = F.when(F.col("gradient") > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide("gradient", "hessian")
    converged = F.abs("gradient") <= TOLERANCE * F.col("target")
    next_tilt = F.when(converged, tilt).when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    )
    next_tilt = next_tilt.otherwise(F.signum(tilt) * F.sqrt(low * high))
    return totals.withColumns(
        {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
    ).drop("gradient", "hessian")


def _solve_source_tilts(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each source's ``target``, ``tilt`` and ``whole_words`` (its word count with all rates rounded down)."""
    size_counts = scratch.store(
        sizes.groupBy("source", "size").agg(F.count("*").alias("docs"))
    )
    size = F.nullif(F.col("size"), F.lit(0))
    words = F.col("docs") * F.col("size")
    sources = size_counts.groupBy("source").agg(
        F.sum(words).alias("source_size"),
        F.min(size).alias("shortest"),
        F.max(size).alias("longest"),
        F.try_divide(F.sum(words * size.cast("double")), F.sum(words)).alias("typical"),
    )
    weights = weights.groupBy("source").agg(
        F.max(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight")
    )
    sources = lookup_join(sources, weights, "source", match_nulls=True)
    sources = scratch.store(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    maybe_broadcast = F.broadcast if is_broadcastable(sources) else lambda df: df

    initial_tilts = _initialize_tilts(
        _allocate_budget(sources, budget_share, max_copies)
    )
    tilts = scratch.store(initial_tilts, replacing=sources)
    for _ in range(MAX_NEWTON_STEPS):
        next_tilts = _newton_step(
            size_counts,
            maybe_broadcast(tilts.select(*initial_tilts.columns)),
            max_copies,
        )
        tilts = scratch.store(next_tilts, replacing=tilts)
        if tilts.filter("NOT solved").isEmpty():
            scratch.discard(size_counts)
            return tilts.select(
                "source", "source_size", "target", "tilt", "whole_words"
            )
    raise RuntimeError(
        f"entropy balancing did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _with_sampling_rates(
    sized_docs: DataFrame, sources: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Add each document's sampling ``rate`` and ``turn``, a random sort key that is null for integer rates.

    Rates with larger fractional parts tend to sort first, so they are more likely to be rounded up.
    """
    fraction = F.col("rate") - F.floor("rate")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    doc_rates = lookup_join(
        sized_docs, broadcast_if_small(sources), "source", match_nulls=True
    ).withColumn("rate", _sampling_rate(max_copies))
    return doc_rates.withColumn(
        "turn", F.try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
    )


def _with_cutoffs(
    sources: DataFrame, doc_rates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add each source's ``last_up`` and ``closing_key``, which determine the rates that are rounded up.

    Rates are rounded up in ``turn`` order through ``last_up``, the last document that fits the source's target. This
    is Rosén's Pareto sampling (1997) with a word budget, so the probability of rounding up is close to the rate's
    fractional part. ``closing_key`` identifies the remaining document that best fills the gap, which is also rounded
    up. A source therefore misses its target by at most half a document, and usually by only a few words.
    """
    size = F.col("size")
    remaining_budget = F.col("room")
    candidates = doc_rates.filter("turn IS NOT NULL").withColumn("added", size)
    candidates = running_sums(candidates, ["source"], ["turn", "row_key"], ["added"])
    candidates = candidates.selectExpr(
        "source", "row_key", "size", "turn", "target - whole_words - added AS room"
    )
    candidates = scratch.store(candidates)
    last_in_budget = (
        candidates.filter(remaining_budget >= 0)
        .groupBy("source")
        .agg(F.max(F.struct("turn", "row_key")).alias("last_up"))
    )

    over_budget = candidates.filter(remaining_budget < 0)
    gaps = over_budget.filter(remaining_budget + size >= 0).select(
        "source", (remaining_budget + size).alias("gap")
    )
    gap_candidates = lookup_join(
        over_budget,
        gaps,
        "source",
        "inner",
        match_nulls=True,
        where=size < 2 * F.col("gap"),
    )
    best_fit = F.expr(
        "min_by(row_key, (abs(size - gap), turn, row_key)) AS closing_key"
    )
    for cutoffs in (last_in_budget, gap_candidates.groupBy("source").agg(best_fit)):
        sources = lookup_join(sources, cutoffs, "source", match_nulls=True)
    return scratch.store(sources, replacing=candidates)


def _copy_count() -> Column:
    rounded_up = (
        "turn IS NOT NULL AND (turn, row_key) <= last_up OR row_key = closing_key"
    )
    return F.expr(f"int(floor(rate) + if({rounded_up}, 1, 0))")


def _with_document_sizes(docs: DataFrame) -> DataFrame:
    size = F.regexp_count(text_of(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    keyed_docs = with_row_key(docs, "doc_id", "text", "source")
    return keyed_docs.select(
        "row_key", "doc_id", F.col("source").cast("string").alias("source"), size, "row"
    )


def _solve_mix(
    sized_docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialised document sizes and the per-source parameters that determine copy counts."""
    if budget_share < 0 or max_copies < 1:
        raise ValueError(
            "budget_share must not be negative, and max_copies must be at least 1"
        )
    scratch = Scratch(sized_docs.sparkSession, "mixing")
    sizes = scratch.store(sized_docs.drop("row"))
    weights = weights.select(F.col("source").cast("string").alias("source"), "weight")
    sources = _solve_source_tilts(sizes, weights, budget_share, max_copies, scratch)
    return sizes, _with_cutoffs(
        sources, _with_sampling_rates(sizes, sources, max_copies, seed), scratch
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` per document.

    ``weights`` has columns ``source`` and ``weight``; if a source appears more than once, its maximum weight is used.
    The total budget is ``budget_share`` times the corpus word count, and each source is capped at ``max_copies``
    times its own word count.
    """
    sizes, sources = _solve_mix(
        _with_document_sizes(docs), weights, budget_share, max_copies, seed
    )
    doc_rates = _with_sampling_rates(sizes, sources, max_copies, seed)
    return doc_rates.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        _copy_count().alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`. Copies keep the original ``doc_id``."""
    sized_docs = _with_document_sizes(docs)
    _, sources = _solve_mix(sized_docs, weights, budget_share, max_copies, seed)
    exploded_copies = F.explode(F.array_repeat(F.lit(True), _copy_count()))
    return (
        _with_sampling_rates(sized_docs, sources, max_copies, seed)
        .select("row", exploded_copies)
        .select("row.*")
    )
