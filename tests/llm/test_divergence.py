"""Test the source audit against a full-vocabulary integer reference, and the k-skyband against its definition."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfpulse.llm.divergence import _smoothed_probability, audit_sources
from shelfpulse.llm.skyband import partition_skybands
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df

TERM_PATTERN = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def shares(
    term_counts: Counter, vocab: list[bytes], smoothing: int
) -> dict[bytes, int]:
    total = sum(term_counts[term] + smoothing for term in vocab)
    return {
        term: 1 + 10**9 * (term_counts[term] + smoothing) // total for term in vocab
    }


def brute_force(
    rows: list[tuple], min_documents: int = 3, top_terms: int = 200, smoothing: int = 1
) -> list[tuple]:
    docs = [
        (lang or "", source or "", TERM_PATTERN.findall((text or "").encode().lower()))
        for lang, source, text in rows
    ]
    result = []
    for lang in {doc[0] for doc in docs}:
        lang_docs = [doc[1:] for doc in docs if doc[0] == lang]
        doc_freq = Counter(term for _, terms in lang_docs for term in set(terms))
        vocab, term_counts = [
            term for term in doc_freq if doc_freq[term] >= min_documents
        ], {name: Counter() for name, _ in lang_docs}
        for source, terms in lang_docs:
            term_counts[source].update(terms)
        lang_probs = shares(sum(term_counts.values(), Counter()), vocab, smoothing)
        source_probs = {
            source: shares(term_counts[source], vocab, smoothing)
            for source in term_counts
        }
        for source, p in source_probs.items():
            other_probs = {
                other.encode(): q
                for other, q in source_probs.items()
                if other != source
            }
            pairs = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for other, q in other_probs.items()
            }
            terms = {
                t: (p[t] - lang_probs[t]) ** 2 // lang_probs[t]
                for t in vocab
                if term_counts[source][t] and p[t] > lang_probs[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted((-score, item) for item, score in scores.items())[
                    :limit
                ]
                result += [
                    (lang, source, part, item.decode(), -v, rank)
                    for rank, (v, item) in enumerate(ranked, 1)
                ]
    return result


def run_source_audit(spark, rows: list[tuple], **options) -> list:
    docs = with_conflicting_columns(
        make_df(spark, "lang string, source string, text string", rows)
    )
    return audit_sources(docs.repartition(3), **options).collect()


@pytest.mark.parametrize("cells", [{}, {"cell_rows": 200, "cell_sources": 3}])
def test_audit_matches_brute_force_regardless_of_partitioning(
    spark, as_on_a_cluster, cells
):
    rng = random.Random(1)
    options = {"min_documents": 2, "top_terms": 7, "smoothing": 2}
    sources = ["hot"] * 6 + [*"abcdefgÉZ", "\uff21", "\U0001f600"]
    rows = [
        (rng.choice("xxy"), rng.choice(sources), generate_text(n, rng.randrange(80)))
        for n in range(300)
    ]
    assert_same_rows(
        run_source_audit(spark, rows, **options, **cells), brute_force(rows, **options)
    )


def test_edge_case_rows_ties_and_groups_without_terms(spark):
    rows = [
        (lang, source, text)
        for lang in (None, "")
        for source in (None, "", "a", "A")
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        ("", "long", generate_text(1, 300_000) + " one" * 9),
        ("", "silent", None),
        ("", "mute", "1 2 3"),
    ]
    rows += [("", "tied", "\U0001f600 \uff21 z é Z9z")] * 3 + [
        ("rare", "a", "word"),
        ("rare", "b", ""),
    ]
    rows += [("alone", "a", "word")] * 3
    actual = run_source_audit(spark, rows)
    assert_same_rows(actual, brute_force(rows))
    assert ("rare", "b", "pair", "a", 0, 1) in actual
    assert (
        run_source_audit(spark, [])
        == run_source_audit(spark, [(None, None, None)])
        == []
    )


def test_smoothed_probability_is_exact_for_large_counts(spark):
    cases = [
        (count, 3 * count + 7)
        for count in (0, 9_223_372_035, 9_223_372_036, 10**13 + 1, 10**18)
    ]
    actual = (
        make_df(spark, "uses long, mass long", cases)
        .select(_smoothed_probability("uses", "mass", 1))
        .collect()
    )
    assert actual == [(1 + 10**9 * (count + 1) // total,) for count, total in cases]


def test_skyband_keeps_exactly_the_terms_with_fewer_than_k_dominators(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    rng = np.random.default_rng(1)
    rows = []
    expected = []
    for group in "ab":
        source_counts = rng.zipf(1.7, 2000)
        lang_counts = source_counts + rng.zipf(1.5, 2000)
        for n in range(2000):
            rows.append((group, f"{n:04d}", int(source_counts[n]), int(lang_counts[n])))
            if (
                (source_counts[:n] >= source_counts[n])
                & (lang_counts[:n] <= lang_counts[n])
            ).sum() < 5:
                expected.append(rows[-1])
    terms = make_df(
        spark, "source string, term string, uses long, lang_uses long", rows[::-1]
    ).coalesce(1)
    assert_same_rows(partition_skybands(terms, ["source"], 5).collect(), expected)
    assert len(expected) < len(rows) / 3
