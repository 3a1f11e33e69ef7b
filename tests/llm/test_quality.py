"""Tests for quality metrics and rules, including cascade ordering and short-circuiting."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from shelfpulse.llm.quality import (
    RULES,
    Rule,
    drop_low_quality,
    evaluate_quality,
    plan_cascade,
)
from shelfpulse.llm.queries import QUALITY_MEASURES, read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, collect_by_key, get_executed_plan

CLEAN_TEXT = generate_text(1, 120)
# Each text deliberately violates one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(2, 49),
    "repeated_phrases": "buy this now " * 40,
    "repeated_lines": "\n".join(
        f"{generate_text(line, 2)}\nsubscribe-today" for line in range(30)
    ),
    "odd_word_length": generate_text(3, 80, ["krzyzew", "schnell", "zwiebel"]),
    "many_symbols": generate_text(4, 80).replace(" ", "$ "),
    "few_letters": " ".join(
        f"{word} {1000 + n}" for n, word in enumerate(generate_text(5, 50).split())
    ),
    "shouting": generate_text(6, 80).upper(),
}


def reference_counts(text: str | None) -> tuple[int, ...]:
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_re.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        generate_text(7, 60_000, "ab"),
        "x y " * 30_000,
    ]
    rows = [*enumerate(texts), (None, CLEAN_TEXT), (3, "One")]
    quality_df = evaluate_quality(
        documents(spark, rows), rules=(), measures=QUALITY_MEASURES
    )
    assert_same_rows(
        quality_df.collect(),
        [(doc_id, *reference_counts(text), True, None) for doc_id, text in rows],
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    texts = [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, generate_text(8, 50), None, ""]
    verdicts = collect_by_key(
        evaluate_quality(documents(spark, enumerate(texts))), "doc_id"
    )
    assert [verdicts[n].rejected_by for n in range(len(texts))] == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
        "too_short",
        "too_short",
    ]
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]


def test_filter_returns_full_rows_without_python_udf_or_shuffle(spark):
    docs_df = documents(
        spark,
        [
            (1, CLEAN_TEXT),
            (1, CLEAN_TEXT),
            (None, CLEAN_TEXT),
            (2, None),
            (3, LOW_QUALITY_TEXTS["shouting"]),
        ],
    )
    filtered_df = drop_low_quality(docs_df)
    assert_same_rows(
        filtered_df.collect(), docs_df.filter(F.col("text") == CLEAN_TEXT).collect()
    )
    assert filtered_df.columns == docs_df.columns
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(filtered_df))


def test_cascade_orders_rules_by_cost_and_selectivity(spark):
    rules = [
        Rule("slow", lambda metrics: metrics["n_repeat_words"] >= 0),
        Rule("slow_and_rare", lambda metrics: metrics["n_repeat_words"] < 0),
        Rule("quick", lambda metrics: metrics["n_words"] > 0),
    ]
    cascade = plan_cascade(
        documents(spark, [(n, generate_text(n, 8000)) for n in range(24)]), rules
    )
    assert [step.rule.name for step in cascade] == ["quick", "slow", "slow_and_rare"]
    assert [step.rejection_rate for step in cascade] == [25 / 26, 25 / 26, 1 / 26]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        Rule("empty", lambda metrics: metrics["n_words"] == 0),
        Rule("divides", lambda metrics: 1 / metrics["n_words"] > 1),
    ]
    quality_df = evaluate_quality(
        documents(spark, [(1, ""), (2, CLEAN_TEXT)]), rules, sample_rows=0
    )
    assert_same_rows(quality_df.collect(), [(1, False, "empty"), (2, True, None)])


def test_empty_input(spark):
    assert (
        evaluate_quality(documents(spark, []), measures=QUALITY_MEASURES).count() == 0
    )


def test_verdicts_agree_with_sample_labels(spark, sample_dir):
    quality_df = evaluate_quality(
        read_table(spark, sample_dir, "documents"),
        measures=["n_words"],
        sample_rows=100,
    )
    labelled_df = quality_df.filter("n_words >= 50").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
