"""Tests for exact substring deduplication against a sliding-window reference implementation."""

from __future__ import annotations

import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm.bwt import lcp_array, suffix_array
from shelfpulse.llm.repeats import remove_repeats
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows


def reference_removal(
    rows: list[tuple[int, str | None]], min_length: int
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data, removed = (text or "").encode(), set()
        for i in range(len(data) - min_length + 1):
            if data[i : i + min_length] in seen:
                removed.update(range(i, i + min_length))
            seen.add(data[i : i + min_length])
        span_bounds = sorted(removed ^ {i + 1 for i in removed})
        result.append(
            (
                doc_id,
                len(data),
                span_bounds,
                bytes(byte for i, byte in enumerate(data) if i not in removed),
            )
        )
    return result


def run_removal(spark, rows, min_length: int = 100, **options) -> list[tuple]:
    result = remove_repeats(documents(spark, rows), min_length, **options).collect()
    return [
        (
            row.doc_id,
            row.n_bytes,
            [bound for span in row.spans for bound in span],
            bytes(row.kept),
        )
        for row in result
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=40),
    st.integers(1, 3),
    st.integers(1, 20),
)
def test_lcp_array_matches_brute_force(byte_values, repeats, limit):
    text = np.array(byte_values * repeats, np.uint8)
    order = suffix_array(text, limit)
    suffixes = [np.resize(np.roll(text, -offset), limit).tobytes() for offset in order]
    assert sorted(order) == list(range(len(text))) and suffixes == sorted(suffixes)
    expected = [
        0,
        *(
            len(os.path.commonprefix(suffixes[rank - 1 : rank + 1]))
            for rank in range(1, len(text))
        ),
    ]
    assert lcp_array(text[order - 1], limit).tolist() == expected


def test_remove_repeats_matches_reference(spark):
    passage = generate_text(1, 60)
    ascii_text = generate_text(2, 90, "abcdefgh")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n)} {passage} {generate_text(-n - 50, 20)}"
            for n in range(10, 16)
        ),
        ascii_text,
        f"<{ascii_text[:99]}>",
        f"[{ascii_text[120:220]}]",
        ascii_text[:60],
        ascii_text[60:120],
        "a" * 100,
        "b" * 101,
        "xyz" * 400,
        "\x00" * 150,
        f"{generate_text(3, 25_000)} {passage} {generate_text(3, 25_000)}",
    ]
    rows = [((n * 7) % len(texts) - 10, text) for n, text in enumerate(texts)]
    assert len({doc_id for doc_id, _ in rows}) == len(rows)
    assert_same_rows(run_removal(spark, rows), reference_removal(rows, 100))


@pytest.mark.parametrize(("length", "shard_bytes"), [(100, 4000), (9, 1500)])
def test_splitting_skewed_buckets_preserves_result(
    spark, as_on_a_cluster, length, shard_bytes
):
    rng = random.Random(1)
    common = generate_text(1, 40)
    texts = [common] * 40 + [
        common[:i] + "!" + common[i:] for i in rng.sample(range(250), 40)
    ]
    texts += [
        f"{generate_text(n % 20, 6)} {common[:70]} {generate_text(n % 30, 6)}"
        for n in range(60)
    ] + ["ab" * 4000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        run_removal(spark, rows, length, shard_bytes=shard_bytes),
        reference_removal(rows, length),
    )


def test_duplicate_rows_count_as_repeats_and_null_ids_sort_last(spark):
    rows = [
        (None, generate_text(1, 30)),
        (5, generate_text(1, 30)),
        (5, generate_text(1, 30)),
        (6, None),
        (6, generate_text(2, 30)),
    ]
    assert_same_rows(run_removal(spark, rows), reference_removal(rows, 100))


def test_span_ending_inside_multibyte_character_leaves_valid_utf8(spark):
    result_df = remove_repeats(
        documents(spark, [(1, "0123456789é"), (2, "0123456789è!")]), min_length=10
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "0123456789é",
        2: "\N{REPLACEMENT CHARACTER}!",
    }


def test_empty_input(spark):
    assert run_removal(spark, []) == []
