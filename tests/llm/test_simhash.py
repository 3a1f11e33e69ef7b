"""Tests for SimHash fingerprints and clustering against a brute-force pairwise reference."""

from __future__ import annotations

import random
import re
from itertools import combinations
from unittest.mock import patch

import pytest
from xxhash import xxh64_intdigest

from shelfpulse.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    simhash_components,
)
from shelfpulse.workspace import Scratch
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, get_executed_plan, make_df


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def groups_by_all_pairs(
    fingerprints: set[int], max_distance: int
) -> dict[int, set[int]]:
    components = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def test_components_match_pairwise_reference(spark):
    variants = [
        f"{generate_text(n % 3, 300)} {generate_text(n, n % 7)}" for n in range(45)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        generate_text(0, 300).upper().replace("É", "é"),
        generate_text(50, 40_000),
    ]
    rows = [(5 - n, text) for n, text in enumerate(texts)] + [
        (None, variants[0]),
        (None, "alone here"),
        (2, "One"),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    components = groups_by_all_pairs(set(fingerprints), 3)
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fp: int) -> int | None:
        ids = (
            doc_id
            for (doc_id, _), other_fp in zip(rows, fingerprints, strict=True)
            if other_fp in components[fp]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (doc_id, fp, get_min_doc_id(fp))
        for (doc_id, _), fp in zip(rows, fingerprints, strict=True)
    ]
    assert_same_rows(simhash_components(documents(spark, rows)).collect(), expected)


@pytest.mark.parametrize(("distance", "tile"), [(3, 16), (1, 512), (4, 512)])
def test_clustering_handles_skewed_buckets_and_transitive_matches(
    spark, as_on_a_cluster, distance, tile
):
    rng = random.Random(distance)

    def sample_bitmask(num_bits: int, width: int) -> int:
        return sum(1 << bit for bit in rng.sample(range(width), num_bits))

    base = rng.getrandbits(64)
    values = [
        base ^ sample_bitmask(rng.randint(3, 6), 24) ^ sample_bitmask(n % 2, 2) << 62
        for n in range(300)
    ]
    for _ in range(200):
        values.append(values[-1] ^ sample_bitmask(rng.randint(1, 5), 64))
    distinct = set(map(signed, values))
    clusters_df = cluster_fingerprints(
        make_df(spark, "fingerprint long", zip(distinct)), distance, tile
    )
    expected = [
        (fp, min(group))
        for fp, group in groups_by_all_pairs(distinct, distance).items()
        if fp > min(group)
    ]
    assert_same_rows(clusters_df.collect(), expected)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 900)
    docs_df = documents(
        spark,
        [
            (7, text),
            (4, text + " more"),
            (4, text + " more"),
            (None, text),
            (None, generate_text(2, 60)),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        [(4, text + " more"), (None, generate_text(2, 60))],
    )


def extract_join_keys(plan: str, join_strategy: str) -> set[str]:
    return {
        key
        for line in plan.splitlines()
        if join_strategy in line
        for key in re.findall(r"(\w+)#\d", line)
    }


def get_executed_plans(store_spy) -> str:
    return "\n".join(
        call.args[1]._jdf.queryExecution().executedPlan().toString()
        for call in store_spy.call_args_list
    )


def test_signatures_and_tiles_are_not_broadcast_even_when_small(spark):
    docs_df = documents(spark, [(n, generate_text(n % 5, 60)) for n in range(10)])
    with patch.object(
        Scratch, "store", autospec=True, side_effect=Scratch.store
    ) as store_spy:
        assert sorted(
            row.doc_id for row in drop_near_duplicates(docs_df).collect()
        ) == [0, 1, 2, 3, 4]
    plans = get_executed_plans(store_spy)
    index_keys = {"signature", "tile", "other_tile"}
    assert not index_keys & extract_join_keys(plans, "BroadcastHashJoin")
    assert index_keys <= extract_join_keys(plans, "SortMergeJoin")


def test_component_assignment_does_not_broadcast_fingerprints(spark):
    with patch.object(
        Scratch, "store", autospec=True, side_effect=Scratch.store
    ) as store_spy:
        components_df = simhash_components(
            documents(spark, [(n, generate_text(n % 5, 60)) for n in range(10)])
        )
    assert "Broadcast" not in get_executed_plan(components_df)
    assert "fingerprint" not in extract_join_keys(
        get_executed_plans(store_spy), "BroadcastHashJoin"
    )
    assert_same_rows(
        components_df.select("doc_id", "component_id").collect(),
        [(n, n % 5) for n in range(10)],
    )


def test_empty_input(spark):
    assert simhash_components(documents(spark, [])).count() == 0
