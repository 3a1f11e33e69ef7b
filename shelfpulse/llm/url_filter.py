"""URL filtering with allow and block rules, falling back to the host's link graph scores when no rule matches.

Trust is personalized PageRank seeded with the trusted hosts (Gyongyi et al., "Combating Web Spam with TrustRank",
2004). Distrust is seeded with the blocked hosts and propagates along reversed edges, so it penalizes hosts that link to
them rather than hosts they link to (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Both scores
share one join per iteration, and contributions to a popular host are aggregated map-side before the shuffle.

Verdicts use unnormalized scores: a seed of weight 1 contributes 1 and propagates a damped fraction of that. A host's
verdict therefore depends on the contributions it receives, not on the size of the rest of the crawl.

A URL that is null or lacks ``://`` has an empty host and path. It matches no rule, is excluded from the graph, and is
allowed, as is any host with zero distrust. Every input page produces one output row, regardless of its id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.sums import total
from shelfpulse.llm.web import extract_host, linked_hosts, extract_path
from shelfpulse.operators.joins import is_broadcastable, lookup_join
from shelfpulse.workspace import Scratch

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
TOLERANCE = 1e-4
SEED_SHARE = 0.5
DISTRUST_RATIO = 2.0
DISTRUST_FLOOR = 0.05

_SCORE_KINDS = ("trust", "distrust")


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"a rule needs the verdict {ALLOW} or {BLOCK} and a lower-case host: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule. Block rules take precedence on ties."""
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
        )
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _transition_weights(links: DataFrame) -> DataFrame:
    """Return forward edges for trust and reversed edges for distrust, with ``share`` set to 1 / out-degree."""
    directions = F.array(
        F.struct(
            F.lit("trust").alias("kind"), F.col("host"), F.col("target").alias("to")
        ),
        F.struct(
            F.lit("distrust").alias("kind"),
            F.col("target").alias("host"),
            F.col("host").alias("to"),
        ),
    )
    edges = links.select(F.inline(directions))
    return lookup_join(
        edges,
        edges.groupBy("kind", "host").agg((1 / F.count("*")).alias("share")),
        ["kind", "host"],
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    normalized: bool = True,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` that either score propagates to.

    ``links`` has columns ``host`` and ``target``; duplicate edges and self-loops are ignored. ``seeds`` has ``host``
    and the weights ``trust`` and ``distrust``. A score is the host's seed weight plus the damped contributions of its
    neighbors. If ``normalized``, each kind of score is scaled to sum to 1. Iteration stops when no score changes by
    more than ``tolerance``, which is absolute for scores up to 1 and relative above that.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be in [0, 1), and tolerance above 0")
    scratch = Scratch(links.sparkSession, "link-graph")
    edges = scratch.store(
        links.select("host", "target").filter("host != target").distinct()
    )
    transitions = scratch.store(_transition_weights(edges), replacing=edges)
    seed_weights = seeds.select(
        "host", *(F.col(kind).cast("double") for kind in _SCORE_KINDS)
    )
    seed_weights = seed_weights.unpivot(
        "host", list(_SCORE_KINDS), "kind", "seed"
    ).filter("seed > 0 AND host IS NOT NULL")
    seed_weights = seed_weights.groupBy("kind", "host").agg(F.sum("seed").alias("seed"))
    # Start at the steady-state mass of a graph with no dangling nodes; this saves most iterations on well-linked graphs.
    scores = scratch.store(
        seed_weights.withColumn("score", F.col("seed") / (1 - damping))
    )
    # Every scored host is a seed or an edge destination, so these two size checks cover all later iterations.
    join_hint = (
        F.broadcast
        if is_broadcastable(transitions) and is_broadcastable(scores)
        else lambda df: df
    )

    converged = False
    while not converged:
        contribs = lookup_join(
            transitions,
            join_hint(scores.select("kind", "host", "score")),
            ["kind", "host"],
            "inner",
        )
        contribs = contribs.select(
            "kind",
            F.col("to").alias("host"),
            (damping * F.expr("share * score")).alias("score"),
        )
        restarts = scores.withColumns(
            {"before": F.col("score"), "score": F.col("seed")}
        )
        grouped = (
            contribs.unionByName(restarts, allowMissingColumns=True)
            .fillna(0.0)
            .groupBy("kind", "host")
        )
        delta = F.abs(F.sum(F.expr("score - before"))).alias("change")
        scores = scratch.store(
            grouped.agg(
                F.sum("seed").alias("seed"), F.sum("score").alias("score"), delta
            ),
            scores,
        )
        converged = scores.filter(
            F.col("change") > tolerance * F.greatest("score", F.lit(1))
        ).isEmpty()
    scratch.discard(transitions)

    sums = [total("score", F.col("kind") == kind) for kind in _SCORE_KINDS]
    # Redistributing the mass lost at dangling nodes to the seeds would only scale all scores by the same factor.
    divisors = scores.agg(*sums).first() if normalized else (1, 1)
    scaled = (
        score / (divisor or 1) for score, divisor in zip(sums, divisors, strict=True)
    )
    return scores.groupBy("host").agg(*scaled).toDF("host", *_SCORE_KINDS)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    distrust_ratio: float = DISTRUST_RATIO,
    distrust_floor: float = DISTRUST_FLOOR,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    seed_share: float = SEED_SHARE,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, longest matching ``rule``, ``verdict`` and host scores.

    A host becomes a trusted or blocked seed if the fraction of its pages that rules allow or block, respectively,
    exceeds ``seed_share``; that fraction is its weight. A rule covering a small part of a site therefore does not
    affect the rest. ``rules`` are inlined into the query plan, so pass long host lists as ``seeds`` instead (see
    :func:`propagate_trust`). If no rule matches, a page is blocked when its host's ``distrust`` is at least
    ``distrust_floor`` and more than ``distrust_ratio`` times its ``trust``.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    parsed = pages.select(
        "page_id",
        extract_host().alias("host"),
        extract_path().alias("path"),
        linked_hosts().alias("targets"),
    )
    labeled = scratch.store(
        parsed.withColumn("found", _longest_matching_rule(rules)).select(
            *parsed.columns, "found.*"
        )
    )
    with_host = labeled.filter("host != ''")
    shares = (
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("int"))
        for verdict in (ALLOW, BLOCK)
    )
    rule_seeds = (
        with_host.groupBy("host")
        .agg(*(F.when(share > seed_share, share) for share in shares))
        .toDF("host", *_SCORE_KINDS)
    )
    all_seeds = (
        rule_seeds
        if seeds is None
        else rule_seeds.unionByName(seeds.select(*rule_seeds.columns))
    )
    links = with_host.select("host", F.explode("targets").alias("target"))
    scores = propagate_trust(links, all_seeds, damping, tolerance, normalized=False)

    trust, distrust = map(F.col, _SCORE_KINDS)
    is_distrusted = (distrust >= distrust_floor) & (distrust > distrust_ratio * trust)
    verdict = F.coalesce(
        "verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    scored = lookup_join(labeled, scores, "host").fillna(0.0, list(_SCORE_KINDS))
    return scored.select("page_id", "host", "path", "rule", verdict, *_SCORE_KINDS)
