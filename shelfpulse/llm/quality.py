"""Filter documents with a short-circuit cascade of quality rules.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Rule order affects the cost
but not which documents pass, so rules are profiled on a sample and ordered by rejection rate per unit of time. All
rules are built-in row-level expressions and need no shuffle or Python UDF.

Null or blank text has no words and all its measures are 0, so it is rejected as too short. Ids are passed through
unchanged, and duplicate rows get the same result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.rows import WORD_PATTERN, text_of

log = logging.getLogger(__name__)

SAMPLE_ROWS = 2000


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. An alias would be inlined into every filter and lambda."""
    return F.transform(F.array(value), func)[0]


def _total_length(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _measure_duplicate_lines(
    text: Column, measure: Callable[[Column], Column]
) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _eval_once(
        lines, lambda lines: measure(lines) - measure(F.array_distinct(lines))
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` occurs more than once. Sorting makes duplicates adjacent in O(n log n)."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                [key(F.get(ordered, i + offset)) for offset in (-1, 1)]
            ),
        )

    return _eval_once(F.sort_array(values), keep_adjacent_duplicates)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Integers sort much faster than strings, so trigram strings are only built for duplicate hashes.
    """

    def pack_hash_and_position(pos: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(words[pos], words[pos + 1], words[pos + 2]), 32)
            + pos
        )

    def to_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), pack_hash_and_position
    )
    candidates = F.transform(
        _find_duplicates_by_key(hashed, lambda packed: F.shiftright(packed, 32)),
        to_trigram,
    )
    covered = F.transform(
        _find_duplicates_by_key(candidates, lambda x: x.words),
        lambda x: F.sequence(x.at, x.at + 2),
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


# Measures by name, each computed from the raw text and its word array. Lengths are in code points.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: _total_length(words),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_capitals": lambda text, words: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_letter_words": lambda text, words: F.size(
        F.filter(words, lambda word: word.rlike(r"\p{L}"))
    ),
    "n_dup_lines": lambda text, words: _measure_duplicate_lines(text, F.size),
    "dup_line_chars": lambda text, words: _measure_duplicate_lines(text, _total_length),
    "n_repeat_words": lambda text, words: _repeated_words(words),
}


@dataclass(frozen=True)
class Text:
    """The input to a rule. ``text["n_words"]`` returns one of the ``MEASURES``, computed only if the rule runs."""

    raw: Column
    words: Column
    known: dict[str, Column]

    def __getitem__(self, measure: str) -> Column:
        return (
            self.known[measure]
            if measure in self.known
            else MEASURES[measure](self.raw, self.words).cast("long")
        )


@dataclass(frozen=True)
class Rule:
    """A named rejection condition. A document passes if the condition evaluates to null."""

    name: str
    rejects: Callable[[Text], Column]


# Language-agnostic rules based on Rae et al., "Scaling Language Models" (2021), appendix A.
RULES = (
    Rule("too_short", lambda text: text["n_words"] < 50),
    Rule(
        "repeated_phrases",
        lambda text: 100 * text["n_repeat_words"] > 50 * text["n_words"],
    ),
    Rule(
        "repeated_lines",
        lambda text: 100 * text["dup_line_chars"]
        > 30 * F.length(text.raw).cast("long"),
    ),
    Rule(
        "odd_word_length",
        lambda text: ~F.try_divide(text["word_chars"], text["n_words"]).between(3, 10),
    ),
    Rule("many_symbols", lambda text: 100 * text["n_symbols"] > 10 * text["n_words"]),
    Rule(
        "few_letters", lambda text: 100 * text["n_letter_words"] < 80 * text["n_words"]
    ),
    Rule("shouting", lambda text: 100 * text["n_capitals"] > 40 * text["word_chars"]),
)


@dataclass(frozen=True)
class RuleEstimate:
    rule: Rule
    rejection_rate: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejection_rate / max(self.nanoseconds, 1.0)


def _eval_with_measures(
    measures: Sequence[str], func: Callable[[Text], Column]
) -> Column:
    """Apply ``func`` to the row's text, precomputing its words and the given measures once."""
    raw = text_of()

    def with_words(words: Column) -> Column:
        values = F.array(*(Text(raw, words, {})[name] for name in measures))
        return _eval_once(
            values,
            lambda computed: func(
                Text(raw, words, {name: computed[i] for i, name in enumerate(measures)})
            ),
        )

    return _eval_once(F.regexp_extract_all(raw, F.lit(WORD_PATTERN), 0), with_words)


def _with_timing(condition: Column) -> Column:
    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    return _eval_once(
        nano_time(),
        lambda start: F.struct(
            condition.alias("rejects"), (nano_time() - start).alias("took")
        ),
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` documents and return the estimates, most cost-effective first.

    Each evaluation is timed on the executors, which excludes scheduling and scan time. ``measures`` lists the
    measures that are precomputed anyway, so they do not count toward a rule's cost. Rejection rates are smoothed,
    so rules that reject nothing in the sample are ordered by cost.
    """
    if not rules:
        return []
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials = _eval_with_measures(
        measures,
        lambda text: F.array(*(_with_timing(rule.rejects(text)) for rule in rules)),
    )
    rate = (F.count_if("trial.rejects") + 1) / (F.count("*") + 2)
    totals = (
        sample.select(F.posexplode(trials).alias("rule", "trial"))
        .groupBy("rule")
        .agg(rate, F.avg("trial.took"))
    )
    stats_by_rule = {index: stats for index, *stats in totals.collect()}
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(index, (0.5, 0.0)))
        for index, rule in enumerate(rules)
    ]
    estimates.sort(key=lambda estimate: -estimate.rejection_per_cost)
    for step in estimates:
        log.info(
            "rule %s rejects %.1f%% in %.0f ns",
            step.rule.name,
            100 * step.rejection_rate,
            step.nanoseconds,
        )
    return estimates


def _first_failed_rule(text: Text, cascade: Sequence[RuleEstimate]) -> Column:
    failures = (F.when(step.rule.rejects(text), step.rule.name) for step in cascade)
    return F.coalesce(*failures, F.lit(None).cast("string"))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the requested ``measures``, ``kept`` and ``rejected_by`` for each document.

    ``rejected_by`` names the first failed rule. Rule order depends on measured timings, so it may differ between
    runs for documents that fail several rules.
    """
    cascade = plan_cascade(docs, rules, measures, sample_rows)

    def build_result(text: Text) -> Column:
        counts = (text[name].alias(name) for name in measures)
        return F.struct(*counts, _first_failed_rule(text, cascade).alias("rejected_by"))

    evaluated = docs.select(
        "doc_id", F.inline_outer(F.array(_eval_with_measures(measures, build_result)))
    )
    return evaluated.select(
        "doc_id", *measures, F.col("rejected_by").isNull().alias("kept"), "rejected_by"
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass every rule."""
    cascade = plan_cascade(docs, rules, sample_rows=sample_rows)
    return docs.filter(
        _eval_with_measures((), lambda text: _first_failed_rule(text, cascade)).isNull()
    )
