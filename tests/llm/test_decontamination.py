"""Test the multi-pattern search against a brute-force check of every window at every position."""

from __future__ import annotations

import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm.decontamination import drop_contaminated, find_contamination
from shelfpulse.llm.wu_manber import (
    Patterns,
    Prefilter,
    build_patterns,
    search,
    split_words,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, get_executed_plan, make_df

LONG = generate_text(1, 40)
OTHER = generate_text(2, 10)
BENCHMARK_ITEMS = [
    (9, LONG),
    (10, LONG),
    (10, LONG),
    (2, OTHER),
    (3, "Two, words!"),
    (None, "naïve"),
    (4, None),
    (5, "?!"),
]
SENTENCES = st.lists(
    st.sampled_from(
        [b"a", b"b", b"1-long-alike", b"xlongendsalike", b"ylongendsalike"]
    ),
    max_size=12,
)
SHARD_OPTIONS = [
    pytest.param({}, id="one shard"),
    pytest.param({"shard_bytes": 500}, id="several shards"),
    pytest.param({"shard_bytes": 500, "memory_bytes": 2000}, id="joined buckets"),
]


def tables(
    items: list[bytes], window: int, prefilter_bytes: int
) -> tuple[Prefilter, list[Patterns]]:
    words = split_words(items)
    prefilter = Prefilter.empty(range(1, window + 1), prefilter_bytes)
    prefilter.add(words, window)
    return prefilter, [build_patterns(words, window)]


def tokenize(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_hits(text: str | None) -> tuple[int, list[int], list[str]]:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS if tokenize(item)
    ):
        width = min(len(item), 10)
        windows = {item[pos : pos + width] for pos in range(len(item) - width + 1)}
        for pos in (
            pos for pos in range(len(words)) if words[pos : pos + width] in windows
        ):
            matched_positions.update(range(pos, pos + width))
            matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(SENTENCES, max_size=4),
    st.lists(SENTENCES, max_size=4),
    st.integers(1, 12),
    st.integers(0, 4000),
)
def test_search_matches_brute_force(texts, items, window, prefilter_bytes):
    texts, items = (
        [b" ".join(words) for words in sentences] for sentences in (texts, items)
    )
    expected = set()
    for item_idx, item in enumerate(tokenize(item.decode()) for item in items):
        width = min(window, len(item))
        patterns = {
            item[pos : pos + width] for pos in range(len(item) - width + 1) if width
        }
        for text_idx, words in enumerate(tokenize(text.decode()) for text in texts):
            expected |= {
                (text_idx, pos, item_idx)
                for pos in range(len(words))
                if words[pos : pos + width] in patterns
            }
    matches = search(split_words(texts), *tables(items, window, prefilter_bytes))
    assert {
        (text_idx, pos, item_idx)
        for text_idx, _, starts, item_indices in matches
        for pos in starts
        for item_idx in item_indices
    } == expected


def test_most_blocks_allow_max_shift():
    prefilter, _ = tables(
        [generate_text(n, 40).encode() for n in range(500)], 10, 200_000
    )
    unseen = split_words([generate_text(999, 10_000).encode()])
    assert (prefilter.shifts(unseen, np.arange(9, 10_000), 10) == 8).mean() > 0.85
    assert (
        sum(len(ends) for width, ends, _ in prefilter.candidates(unseen) if width == 10)
        < 10
    )


@pytest.mark.parametrize("budget", SHARD_OPTIONS)
def test_find_contamination_matches_reference(spark, budget):
    item = LONG.split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item[:9]),
        " ".join(item[9:15]),
        "-".join(item[5:15]).title(),
        f"{OTHER} {LONG} filler {OTHER}",
        " ".join(f"{generate_text(n, 250 + n % 13)} {OTHER}" for n in range(100, 300)),
    ]
    rows = [*enumerate(texts), (None, LONG), (4, "Two WORDS")]
    benchmark = make_df(spark, "item_id long, text string", BENCHMARK_ITEMS)
    result_df = find_contamination(documents(spark, rows), benchmark, **budget)
    actual = [
        (r.doc_id, r.n_words, [pos for s in r.spans for pos in range(*s)], r.item_ids)
        for r in result_df.collect()
    ]
    assert_same_rows(actual, [(doc_id, *reference_hits(text)) for doc_id, text in rows])


@pytest.mark.parametrize("budget", SHARD_OPTIONS)
def test_drops_only_contaminated_rows(spark, budget):
    docs = documents(
        spark,
        [
            (1, LONG),
            (1, "shares only an id"),
            (2, None),
            (None, OTHER),
            (None, "clean"),
        ],
    )
    clean_df = drop_contaminated(
        docs, make_df(spark, "item_id long, text string", BENCHMARK_ITEMS), **budget
    )
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(),
        [(1, "shares only an id"), (2, None), (None, "clean")],
    )


def test_long_texts_are_filtered_without_truncation_or_shuffle(spark):
    filler = "filler " * 700_000
    docs = documents(
        spark, enumerate([filler, LONG, filler + OTHER, "clean"])
    ).coalesce(1)
    clean_df = drop_contaminated(
        docs, make_df(spark, "item_id long, text string", BENCHMARK_ITEMS)
    ).select("doc_id")
    assert clean_df.collect() == [(0,), (3,)]
    assert "Exchange" not in get_executed_plan(clean_df)


@pytest.mark.parametrize(
    ("operator", "memory_bytes"),
    [
        (find_contamination, 10**6),
        (drop_contaminated, 10**6),
        (find_contamination, 2000),
    ],
)
def test_corpus_is_scanned_once_with_sharded_benchmark(spark, operator, memory_bytes):
    docs = documents(spark, enumerate([LONG, OTHER, "clean"]))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    benchmark = make_df(spark, "item_id long, text string", BENCHMARK_ITEMS)
    operator(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark,
        shard_bytes=50,
        memory_bytes=memory_bytes,
    ).collect()
    assert rows_read.value == 3


def test_empty_tables(spark):
    empty_benchmark = make_df(spark, "item_id long, text string", [])
    assert_same_rows(
        find_contamination(documents(spark, [(1, LONG)]), empty_benchmark).collect(),
        [(1, 40, [], [])],
    )
    assert find_contamination(documents(spark, []), empty_benchmark).count() == 0
    assert [
        drop_contaminated(documents(spark, rows), empty_benchmark).count()
        for rows in ([], [(1, LONG)])
    ] == [0, 1]


def test_window_shared_by_many_items_is_deduplicated():
    prefilter, [patterns] = tables(
        [f"{OTHER} question{n}".encode() for n in range(5000)], 10, 1 << 16
    )
    [(text_idx, _, starts, item_indices)] = search(
        split_words([b"clean", f"{OTHER} ".encode() * 300]), prefilter, [patterns]
    )
    assert len(patterns.keys_edges_places[10][0]) == 5001
    assert (text_idx, starts, item_indices.tolist()) == (
        1,
        list(range(0, 3000, 10)),
        list(range(5000)),
    )


def test_shared_prefix_reports_all_matching_items_per_document(spark):
    benchmark = make_df(
        spark,
        "item_id long, text string",
        [(n, f"{OTHER} question{n}") for n in range(3000)],
    )
    docs = documents(
        spark, [(n, f"{OTHER} more" if n % 2 else "clean") for n in range(400)]
    ).coalesce(1)
    hits = find_contamination(docs, benchmark).selectExpr(
        "doc_id % 2 AS odd", "n_words", "item_ids"
    )
    group_counts = sorted(map(tuple, hits.groupBy(*hits.columns).count().collect()))
    assert group_counts == [
        (0, 1, [], 200),
        (1, 11, sorted(map(str, range(3000))), 200),
    ]
