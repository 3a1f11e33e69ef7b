"""Test license detection on exact, reworded and materially modified license texts."""

from __future__ import annotations

import random
import textwrap
from collections import Counter
from itertools import groupby

import pytest

from shelfpulse.llm.license_texts import NO_LICENSE, SPDX_TAG, TEMPLATES
from shelfpulse.llm.license_wording import (
    Template,
    CompiledTemplate,
    join_padded,
    tokenize,
)
from shelfpulse.llm.licenses import (
    KEYWORD_PREFIXES,
    MIN_SIMILARITY,
    MAX_CANDIDATES,
    LicenseScanner,
    build_findings,
    scan_licenses,
    turn_of,
)
from shelfpulse.llm.queries import license_findings, read_table
from tests.llm.license_cases import (
    MIT,
    MODIFIED_LICENSE_CASES,
    NO_LICENSE_CASES,
    DECLARED_LICENSE_CASES,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, collect_by_key

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def run_license_scan(spark, texts: list[str], **options) -> list:
    rows_by_id = collect_by_key(
        scan_licenses(documents(spark, enumerate(texts)), **options), "doc_id"
    )
    return [rows_by_id[n] for n in range(len(texts))]


def brute_force(
    text: str, templates: list[CompiledTemplate], known_licenses: dict[str, str]
) -> list:
    """Try every template on each unmatched span and keep the best, without keyword, block or compression pruning."""
    words, hits = tokenize(text), []
    for (_, size), candidates in groupby(sorted(templates, key=turn_of), turn_of):
        bounds, candidates = [
            0,
            *(bound for hit in sorted(hits) for bound in hit[0][:2]),
            len(words),
        ], list(candidates)
        gaps = list(zip(bounds[::2], bounds[1::2], strict=True))
        for start, stop in gaps:
            passage = join_padded(words[start:stop]), Counter(words[start:stop])
            matches = [
                (match, candidate)
                for candidate in candidates
                if (match := candidate.exactly_in(*passage))
            ]
            if size and not matches:
                matches = [
                    (match, candidate)
                    for candidate in candidates
                    if (match := candidate.nearly_in(*passage, MIN_SIMILARITY))
                ]
            if matches:
                match, best = max(matches, key=lambda pair: pair[0].weight)
                hits.append(
                    (
                        match._replace(
                            start=start + match.start, stop=start + match.stop
                        ),
                        best.template,
                        0,
                    )
                )
                gaps += [(start, start + match.start), (start + match.stop, stop)]
    return build_findings(text, sorted(hits), known_licenses)


def test_each_template_matches_only_its_own_license(spark):
    templates = [
        template
        for template in TEMPLATES
        if template.license not in (SPDX_TAG, NO_LICENSE)
        for _ in range(4)
    ]
    texts = [
        f"{generate_text(n, n % 4 * 40)}\n{template.text}\n{generate_text(-n, n % 3 * 40)}"
        for n, template in enumerate(templates)
    ]
    for template, text, row in zip(
        templates, texts, run_license_scan(spark, texts), strict=True
    ):
        [finding] = row.findings
        assert (row.licenses, finding.similarity) == ([template.license], 1)
        assert text[finding.start : finding.stop] == template.text.rstrip("./>!]")


def test_classifies_real_texts_as_stated_modified_or_neither(spark):
    expected = {
        text: (names, []) for text, names in DECLARED_LICENSE_CASES.items()
    } | dict.fromkeys(NO_LICENSE_CASES, ([], []))
    expected |= {text: ([], names) for text, names in MODIFIED_LICENSE_CASES.items()}
    rows = run_license_scan(spark, list(expected))
    assert {
        text: (row.licenses, row.modified)
        for text, row in zip(expected, rows, strict=True)
    } == expected


@pytest.mark.parametrize("winners", [1, MAX_CANDIDATES])
def test_ranked_scan_matches_brute_force(winners):
    rng = random.Random(1)
    cases = [*DECLARED_LICENSE_CASES, *MODIFIED_LICENSE_CASES, *NO_LICENSE_CASES]
    short_cases = [text for text in cases if len(text) < 2000]
    mixed_cases = [
        f"\n\n{generate_text(n, n % 3 * 30)}\n\n".join(rng.sample(short_cases, 4))
        for n in range(150)
    ]
    scanner = LicenseScanner(TEMPLATES, KEYWORD_PREFIXES, MIN_SIMILARITY, winners)
    templates = list(map(CompiledTemplate, TEMPLATES))
    for text in cases + mixed_cases:
        assert [
            finding._replace(saving=0) for finding in scanner.scan(text)
        ] == brute_force(text, templates, scanner.known)


@pytest.mark.parametrize("names", ["AB", "BA"])
def test_ties_are_broken_by_template_order(spark, names):
    tied_templates = [Template(name, "Lending is fine.") for name in names]
    assert run_license_scan(
        spark, ["lending is fine"], templates=tied_templates, cues=["lend"]
    )[0].licenses == [names[0]]


def test_ignores_formatting_and_reports_changed_words(spark):
    commented = "\n".join(f" * {line}" for line in textwrap.wrap(MIT.upper(), 60))
    reworded = MIT.replace("free of charge", "for a fee")
    [[exact], [changed]] = (
        row.findings for row in run_license_scan(spark, [commented, reworded])
    )
    assert (exact.license, exact.missing, exact.added) == (
        "MIT",
        [],
        [],
    ) and exact.saving > 0.95
    assert (changed.license, changed.missing, changed.added) == (
        "MIT",
        ["free", "of", "charge"],
        ["for", "a", "fee"],
    )
    assert (exact.status, changed.status) == ("stated", "modified")


def test_different_terms_and_incidental_mentions_are_not_reported_as_licenses(spark):
    texts = [
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under CC BY 1.0.",
        MIT.replace("is hereby granted", "is not granted"),
        MIT[: len(MIT) // 2],
        "She passed her driving license test, and all her rights were reserved for later.",
    ]
    assert [row.licenses for row in run_license_scan(spark, texts)] == [[]] * len(texts)


def test_older_versions_and_or_later_clauses_have_distinct_spdx_ids(spark):
    notices = {
        "Licensed under CC BY 3.0.": "CC-BY-3.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License 3.0.": "CC-BY-SA-3.0",
        "Shared under a Creative Commons Attribution-NonCommercial-NoDerivs 2.0 license.": "CC-BY-NC-ND-2.0",
        "Released under the GNU Lesser General Public License, version 2.1 or later.": "LGPL-2.1-or-later",
        "Released under the GNU Affero General Public License, version 3 or later.": "AGPL-3.0-or-later",
    }
    assert [row.licenses for row in run_license_scan(spark, list(notices))] == [
        [name] for name in notices.values()
    ]


def test_similar_template_with_better_compression_does_not_mask_license(spark):
    names = sorted(
        {
            template.license
            for template in TEMPLATES
            if template.license.startswith("CC-")
        }
    )
    texts = [
        f"{generate_text(n, 60)} SPDX-License-Identifier: {name} {generate_text(-n, 60)}"
        for n, name in enumerate(names)
    ]
    assert [row.licenses for row in run_license_scan(spark, texts, winners=1)] == [
        [name] for name in names
    ]


def test_each_license_occurrence_in_long_text_is_reported_once(spark):
    [row] = run_license_scan(
        spark, ["\n".join([generate_text(1, 60_000), *[MIT] * 7, *NOTICES, *NOTICES])]
    )
    assert [finding.license for finding in row.findings] == ["MIT"] * 7 + [
        *NOTICES.values()
    ] * 2


def test_custom_templates(spark):
    custom_templates = [Template("House", "Lending is fine if you bring it back.")]
    [row] = run_license_scan(
        spark,
        ["Note: lending is fine if you bring it back"],
        templates=custom_templates,
        cues=["lend"],
    )
    assert row.licenses == ["House"]
    with pytest.raises(ValueError, match="no cue word"):
        scan_licenses(documents(spark, []), custom_templates)


def test_edge_case_rows_have_no_findings(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "license"), (None, "license")]
    assert_same_rows(
        scan_licenses(documents(spark, rows)).collect(),
        [(doc_id, [], [], []) for doc_id, _ in rows],
    )
    assert scan_licenses(documents(spark, [])).count() == 0


def test_detects_sample_notices_without_false_positives(spark, sample_dir):
    rows = (
        license_findings(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert any(row.licenses for row in rows)
    for row in rows:
        assert row.licenses == sorted(
            name for notice, name in NOTICES.items() if notice in row.text
        )
