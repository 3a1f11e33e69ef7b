"""Test the text model's held-out accuracy and how each additional signal affects the predicted language."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfpulse.llm.language import (
    identify_document_languages,
    identify_languages,
    train_text_model,
)
from shelfpulse.llm.queries import corpus_languages, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    pages,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

# Synthetic languages, each with its own syllables.
SYLLABLES = {
    "de": ["sch", "ung", "ü", "ver"],
    "en": ["th", "ing", "wh", "ly"],
    "fr": ["eau", "é", "que", "oi"],
}


def make_page(
    language: str | None, declared: str | None = None, seed: int = 0, words: int = 60
) -> str:
    text = generate_text(seed, words, SYLLABLES[language]) if language else "404"
    return f"<html {f'lang={declared}' if declared else ''}><p>{text}</p></html>"


CASES = {
    "text beats all else": ("http://shop.example.com/", make_page("fr", "en"), "fr"),
    "markup": (None, make_page(None, '"FR-ca"'), "fr"),
    "suffix": ("http://never-seen.de/", make_page(None), "de"),
    "domain": ("http://new.journal.com/", make_page(None), "fr"),
    "host": ("https://user@Berlin.example.com.:8080/", make_page(None), "de"),
    "corpus": (None, None, "en"),
    "scripts": (
        None,
        f"<script>{generate_text(1, 500, SYLLABLES['en'])}</script>"
        + "&eacute;que " * 20,
        "fr",
    ),
    "whole text": (
        None,
        make_page("en", words=20_000)
        + make_page("de", words=40_000)
        + "&#"
        + "9" * 5000,
        "de",
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(n, 300, syllables))
        for language, syllables in SYLLABLES.items()
        for n in range(3)
    ]
    return train_text_model(
        make_df(
            spark,
            "lang string, text string",
            [*rows, (None, "unlabelled"), ("en", None)],
        )
    )


@pytest.fixture(scope="module")
def judged(spark, model) -> list:
    hosts = [
        ("shop.example.com", "en", 80),
        ("berlin.example.com", "de", 12),
        ("www.journal.com", "fr", 12),
    ]
    hosts += [(f"site{n}.de", "de", 1) for n in range(12)]
    crawl = [
        (f"http://{host}/", make_page(lang, lang if n % 2 else None, n))
        for host, lang, k in hosts
        for n in range(k)
    ]
    rows = [(None, *row) for row in crawl] + [
        (-1, "", text) for text in EDGE_CASE_TEXTS
    ]
    rows += [(n, url, html) for n, (url, html, _) in enumerate(CASES.values())]
    result = identify_languages(pages(spark, rows), model).collect()
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize(("number", "case"), list(enumerate(CASES)))
def test_strongest_signal_determines_language(judged, number, case):
    assert [row.language for row in judged if row.page_id == number] == [CASES[case][2]]


def test_confidence_reflects_signal_strength(judged):
    by_case = {
        list(CASES)[row.page_id]: row for row in judged if row.page_id not in (None, -1)
    }
    assert (
        by_case["text beats all else"].confidence
        > 0.99
        > by_case["corpus"].confidence
        > 1 / 3
    )
    assert by_case["markup"][1:4] == (None, "fr", None)
    assert all(1 / 3 <= row.confidence <= 1 for row in judged)


def test_page_is_excluded_from_its_own_prior(spark, model):
    [prediction] = identify_languages(
        pages(spark, [(1, "http://a.de/", make_page(None, "fr"))]), model
    ).collect()
    assert (prediction.language, prediction.confidence) == (
        "fr",
        pytest.approx(0.7 / (0.7 + 2 * 0.1 / 3)),
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    test_df = docs.filter(is_held_out)
    predictions = identify_document_languages(
        test_df, train_text_model(docs.filter(~is_held_out))
    ).join(test_df, "doc_id")
    assert (
        predictions.agg(
            F.avg((F.col("language") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_leave_one_out_prediction_matches_retrained_model(spark):
    rows = [
        (n, None, language, generate_text(n, 30, SYLLABLES[language]))
        for n, language in enumerate(SYLLABLES)
    ]
    rows += [
        (10, None, label, text) for text in EDGE_CASE_TEXTS for label in ("fr", None)
    ]
    # The last row is intentionally mislabelled.
    rows.append((20, None, "de", "zyzzyva &amp; quizz thing"))
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, source string, lang string, text string", rows)
    )
    full_model = train_text_model(docs)
    mislabelled_df = docs.filter("doc_id = 20")
    assert (
        identify_document_languages(mislabelled_df, full_model).first().language == "de"
    )

    leave_one_out = identify_document_languages(
        mislabelled_df, full_model, trained_on=True
    ).first()
    retrained = identify_document_languages(
        mislabelled_df, train_text_model(docs.filter("doc_id != 20"))
    ).first()
    assert (leave_one_out.language, leave_one_out.confidence) == (
        "en",
        pytest.approx(retrained.confidence, rel=1e-5),
    )
    assert identify_document_languages(docs, full_model, trained_on=True).filter(
        "confidence > 0"
    ).count() == len(rows)


def test_report_matches_held_out_labels(spark, sample_dir):
    predictions = corpus_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.agg(
            F.avg((F.col("language") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.98
    )


def reference_buckets(text: str) -> list[int]:
    data = f" {text} ".encode() if text else b""
    ngrams = (
        data[pos : pos + width]
        for width in (2, 3, 4)
        for pos in range(len(data) - width + 1)
    )
    return [int.from_bytes(ngram, "big") * 0x9E3779B1 % 2**32 >> 16 for ngram in ngrams]


def reference_posteriors(training: dict[str, str], crawl: list[tuple]) -> np.ndarray:
    """Compute the posterior for each (host, declared language, text) page using leave-one-out statistics."""
    languages = list(training)
    counts = [Counter(reference_buckets(text)) for text in training.values()]
    text_probs = np.ones((len(crawl), len(languages)))
    for page_idx, (_, _, text) in enumerate(crawl):
        for bucket in reference_buckets(text):
            text_probs[page_idx] *= [
                (0.99 * freqs[bucket] / freqs.total() + 0.01 / 2**16) ** (1 / 9)
                for freqs in counts
            ]
    text_probs /= text_probs.sum(axis=1, keepdims=True)

    fused = text_probs.copy()
    for page_idx, (host, declared, _) in enumerate(crawl):
        other_pages, prior = [n for n in range(len(crawl)) if n != page_idx], 1 / len(
            languages
        )
        for depth in (0, 1, 2, 9):
            same_suffix = [
                n
                for n in other_pages
                if crawl[n][0].split(".")[::-1][:depth] == host.split(".")[::-1][:depth]
            ]
            prior = (text_probs[same_suffix].sum(axis=0) + 5 * prior) / (
                len(same_suffix) + 5
            )
        markup_prior = [
            (
                0.2
                if declared is None
                else 0.7 if declared == lang else 0.1 / len(languages)
            )
            for lang in languages
        ]
        markup_counts = text_probs[
            [n for n in other_pages if crawl[n][1] == declared]
        ].sum(axis=0) + 5 * np.array(markup_prior)
        fused[page_idx] *= (
            prior * markup_counts / (text_probs[other_pages].sum(axis=0) + 5)
        )
    return fused / fused.sum(axis=1, keepdims=True)


def test_posteriors_match_reference_when_fusion_changes_predictions(spark):
    rng = random.Random(1)
    similar_langs = {
        "da": ["ka", "lo", "mi"],
        "no": ["ka", "lo", "su"],
        "sv": ["ka", "mi", "su"],
    }
    training = {
        lang: generate_text(1, 300, syllables)
        for lang, syllables in similar_langs.items()
    }
    hosts = {
        "a.shop.dk": "da",
        "b.shop.dk": "da",
        "c.shop.dk": "no",
        "avis.no": "no",
        "x.com": "sv",
        "y.com": "da",
    }
    crawl = []
    for n, (host, host_lang) in enumerate(rng.choices(list(hosts.items()), k=90)):
        true_lang = rng.choice([host_lang] * 6 + list(similar_langs))
        crawl.append(
            (
                host,
                rng.choice([true_lang, true_lang, None, "en", "sv"]),
                generate_text(n, rng.randrange(3), similar_langs[true_lang]),
            )
        )
    rows = [
        (n, f"http://{host}/", f"<html lang={declared or ''}>{text}")
        for n, (host, declared, text) in enumerate(crawl)
    ]
    model = train_text_model(
        make_df(spark, "lang string, text string", training.items())
    )

    actual = sorted(identify_languages(pages(spark, rows), model).collect())
    expected = reference_posteriors(training, crawl)
    assert [row.language for row in actual] == [
        list(similar_langs)[lang_idx] for lang_idx in expected.argmax(axis=1)
    ]
    assert [row.confidence for row in actual] == pytest.approx(
        expected.max(axis=1), rel=1e-4
    )
    assert sum(row.text_language not in (None, row.language) for row in actual) >= 5


def test_ties_are_broken_by_language_sort_order(spark):
    tied_model = train_text_model(
        make_df(
            spark,
            "lang string, text string",
            [("zz", "same"), ("mm", "same"), ("aa", "x")],
        )
    )
    [row] = identify_languages(
        pages(spark, [(1, None, "same " * 9)]), tied_model
    ).collect()
    assert (row.text_language, row.language, row.confidence) == (
        "mm",
        "mm",
        pytest.approx(0.5),
    )


def test_model_spanning_multiple_broadcasts(spark):
    scripts = {f"l{n}": [chr(0x4E00 + 3 * n + k) for k in range(3)] for n in range(300)}
    texts = [
        (lang, generate_text(seed, 30, letters))
        for lang, letters in scripts.items()
        for seed in (1, 2)
    ]
    rows = [(n, "web", *labelled) for n, labelled in enumerate(texts)]
    docs = make_df(
        spark, "doc_id long, source string, lang string, text string", rows
    ).coalesce(1)
    predictions = identify_document_languages(
        docs, train_text_model(docs), trained_on=True
    )
    assert [row.language for row in sorted(predictions.collect())] == [
        lang for lang, _ in texts
    ]


def test_empty_tables(spark, model):
    untrained = train_text_model(make_df(spark, "lang string, text string", []))
    assert (
        identify_languages(pages(spark, [(1, None, make_page("en"))]), untrained)
        .first()
        .language
        is None
    )
    assert identify_languages(pages(spark, []), model).count() == 0
