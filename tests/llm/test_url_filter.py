"""Tests for URL rules against handwritten cases and for trust propagation against a direct linear solve."""

from __future__ import annotations

import random
import re
from urllib.parse import urlsplit

import numpy as np
import pytest

from shelfpulse.llm.queries import URL_RULES, read_table, url_verdicts
from shelfpulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    propagate_trust,
)
from shelfpulse.llm.web import linked_hosts
from tests.llm.support import pages
from tests.support import assert_same_rows, collect_by_key, make_df

URL_CASES = [
    (
        "HTTP://WWW.Example.COM/en/a?x=1#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "https://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("x://net/es/\nhttp://b.com/", "net", "/es/\nhttp://b.com/", "net/es/", BLOCK),
    ("http://bare.com?next=/a", "bare.com", "", None, ALLOW),
    ("http://Ä.com:80/", "Ä.com:80", "/", None, ALLOW),
    ("example.com/en/", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(n, url_case[0], None) for n, url_case in enumerate(URL_CASES)] + [
        (None, None, ""),
        (None, None, ""),
    ]
    verdicts_df = classify_urls(pages(spark, rows), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    expected = [(n, *url_case[1:]) for n, url_case in enumerate(URL_CASES)] + [
        (None, "", "", None, ALLOW)
    ] * 2
    assert_same_rows(verdicts_df.collect(), expected)


def test_hosts_are_extracted_only_from_followable_links(spark):
    html = (
        """<A class=x HREF='HTTPS://One.org/a'>1</A><a href=//two.org>2</a><a href="http://one.org?again">1</a>
        <a href="/relative"></a><a rel="nofollow" href="http://paid.org/"></a><a data-href="http://data.org/"></a>
        <!-- <a href="http://comment.org/"> --><script>'<a href="http://script.org/">'</script>"""
        + "<a " * 100_000
    )
    assert make_df(spark, "html string", [(html,)]).select(linked_hosts()).first()[
        0
    ] == ["one.org", "two.org"]


def test_scores_satisfy_pagerank_equations(spark):
    rng, n_hosts, damping = random.Random(1), 25, 0.5
    links = [
        (rng.randrange(20), rng.choice([0, rng.randrange(n_hosts)])) for _ in range(90)
    ]
    seeds = {1: (3.0, 0.0), 2: (1.0, 0.0), 0: (0.0, 1.0), 24: (0.0, 2.0)}
    scores_df = propagate_trust(
        make_df(spark, "host long, target long", links),
        make_df(
            spark,
            "host long, trust double, distrust double",
            [(host, *weights) for host, weights in seeds.items()],
        ),
        damping,
    )
    actual = collect_by_key(scores_df, "host")
    graph = np.zeros((n_hosts, n_hosts))
    for host, target in links:
        graph[host, target] = host != target
    for column, adjacency in enumerate([graph, graph.T]):
        restart = np.array([seeds.get(host, (0, 0))[column] for host in range(n_hosts)])
        restart /= restart.sum()
        transitions = np.array(
            [row / row.sum() if row.any() else restart for row in adjacency]
        )
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transitions.T, (1 - damping) * restart
        )
        assert [
            actual[h][1 + column] if h in actual else 0 for h in range(n_hosts)
        ] == pytest.approx(expected, abs=2e-4)


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    links = {
        "trusted": "news",
        "news": "blog",
        "spam": "victim",
        "farm": "spam",
        "feeder": "farm",
        "fan": "listed",
    }
    hosts = [*links, "blog", "victim", "alone"]
    rows = [
        (n, f"http://{h}.org/", f'<a href="http://{links.get(h, h)}.org/">')
        for n, h in enumerate(hosts)
    ]
    seeds_df = make_df(
        spark, "host string, trust int, distrust int", [("listed.org", 0, 1)]
    )
    verdicts_df = classify_urls(
        pages(spark, rows),
        [UrlRule(ALLOW, "trusted.org"), UrlRule(BLOCK, "spam.org")],
        seeds_df,
    )
    blocked_hosts = {row.host for row in verdicts_df.collect() if row.verdict == BLOCK}
    assert blocked_hosts == {"spam.org", "farm.org", "feeder.org", "fan.org"}


def reference_verdicts(
    rows: list[tuple], rules: list[UrlRule], damping: float
) -> list[tuple]:
    """Return (page_id, verdict, trust, distrust) for each page, solving one linear system per score type."""
    parsed_urls = [urlsplit(url) for _, url, _ in rows]
    rule_verdicts = []
    for _, host, path, *_ in parsed_urls:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule_verdicts.append(
            max(matches, key=lambda rule: len(rule.name)).verdict if matches else None
        )
    hosts, host_ids = np.unique(
        [parsed_url.netloc for parsed_url in parsed_urls], return_inverse=True
    )
    graph = np.zeros((len(hosts), len(hosts)))
    for host_id, (_, _, html) in zip(host_ids, rows, strict=True):
        graph[host_id, np.isin(hosts, re.findall('href="https?://([^/"]+)', html))] = 1
    np.fill_diagonal(graph, 0)
    scores = []
    for verdict, adjacency in ((ALLOW, graph), (BLOCK, graph.T)):
        rates = np.bincount(
            host_ids, [rule_verdict == verdict for rule_verdict in rule_verdicts]
        ) / np.bincount(host_ids)
        transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        scores.append(
            np.linalg.solve(
                np.eye(len(hosts)) - damping * transitions.T, rates * (rates > 0.5)
            )[host_ids]
        )
    return [
        (
            row[0],
            rule_verdict
            or (BLOCK if distrust >= 0.05 and distrust > 2 * trust else ALLOW),
            trust,
            distrust,
        )
        for row, rule_verdict, trust, distrust in zip(
            rows, rule_verdicts, *scores, strict=True
        )
    ]


def assert_same_verdicts(df, expected: list[tuple]) -> None:
    actual, expected = sorted(
        df.select("page_id", "verdict", "trust", "distrust").collect()
    ), sorted(expected)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert np.allclose(
        [row[2:] for row in actual], [row[2:] for row in expected], atol=2e-3
    )


def test_verdicts_match_dense_reference_for_linked_pages_with_random_ids(spark):
    rng = random.Random(2)
    hosts = [f"site{n}.{('com', 'net', 'org', 'org')[n % 4]}" for n in range(60)]
    rows = []
    for page_id in rng.sample(range(10**6), 400):
        link = f'<a href="https://{rng.choice(hosts)}/">' if rng.random() < 0.2 else ""
        rows.append(
            (
                page_id,
                f"http://{hosts[len(rows) % 60]}/{rng.choice(['es', 'fr', 'de'])}/",
                link,
            )
        )
    expected = reference_verdicts(rows, URL_RULES, 0.5)
    assert {
        verdict
        for row, (_, verdict, *_) in zip(rows, expected, strict=True)
        if ".org" in row[1]
    } == {ALLOW, BLOCK}
    assert_same_verdicts(
        classify_urls(pages(spark, rows), URL_RULES, damping=0.5), expected
    )


def test_report_matches_dense_reference_on_sample_data(spark, sample_dir):
    rows = (
        read_table(spark, sample_dir, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    assert_same_verdicts(
        url_verdicts(spark, sample_dir), reference_verdicts(rows, URL_RULES, 0.85)
    )


def test_host_is_blocked_only_when_rules_block_majority_of_its_pages(spark):
    sites = {"large.net": (1, 999), "small.net": (1, 1), "mostly.net": (2, 1)}
    urls = [
        f"http://{host}/{path}/"
        for host, (n_blocked, n_unmatched) in sites.items()
        for path in ["es"] * n_blocked + ["de"] * n_unmatched
    ]
    unmatched_df = classify_urls(
        pages(spark, [(n, url, "") for n, url in enumerate(urls)]), URL_RULES
    ).filter("rule IS NULL")
    expected = [
        ("large.net", ALLOW, 999),
        ("small.net", ALLOW, 1),
        ("mostly.net", BLOCK, 1),
    ]
    assert_same_rows(
        unmatched_df.groupBy("host", "verdict").count().collect(), expected
    )


@pytest.mark.parametrize("order", [1, -1])
def test_block_rule_takes_precedence_on_length_tie(spark, order):
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/ad")][::order]
    row = classify_urls(pages(spark, [(1, "http://a.org/ads", "")]), rules).first()
    assert (row.rule, row.verdict) == ("org/ad", BLOCK)


def test_empty_input_and_no_rules(spark):
    assert classify_urls(pages(spark, []), []).count() == 0
