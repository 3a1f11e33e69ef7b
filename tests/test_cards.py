"""Tests for card page parsing, the card cache, snapshot, history and photo audit. Malformed JSON samples are synthetic."""

from __future__ import annotations

import logging
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfpulse import Tables
from shelfpulse.jobs.card_store import (
    BadPagesError,
    merge_card_history,
    read_card_snapshot,
    validate_card_pages,
)
from shelfpulse.jobs.exports import run_photo_audit
from shelfpulse.operators.cards import (
    CacheState,
    load_card_cache,
    scan_cards,
    validate_pages,
)
from shelfpulse.plans.cards.queries import card_snapshot_refresh, photo_audit
from shelfpulse.plans.registry import build_reference_sql
from shelfpulse.sources.sheets import scan_id_list
from shelfpulse.sources.stores import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows_from_files,
    make_source_df,
    stopped_at,
)
from tests.worked_example import make_dropped_file, make_page


def make_pages_df(spark, bodies):
    return make_source_df(
        spark,
        "card_pages",
        [{"page_no": n, "body": body} for n, body in enumerate(bodies)],
    )


def test_page_status(spark):
    cases = {
        '{"cards": [{}]}': "ok",
        '{"cards": [], "cards": [{}]}': "ok",
        '{"error": "true", "cards": [null]}': "ok",
        '{"error": true, "cards": [{}]}': "error",
        '{"cards": "[1]"}': "empty",
        "{}": "empty",
        '{"cards": [{}]}{"cards": [{}]}': "unreadable",
        '{"cards": [{}]}, 1] and so on': "unreadable",
        '{"cards": [{},]}': "unreadable",
        "{'cards': [{}]}": "unreadable",
        '{"cards": [NaN]}': "unreadable",
        '"{}"': "unreadable",
        None: "unreadable",
    }
    assert [
        row.status
        for row in validate_pages(make_pages_df(spark, cases))
        .select("status")
        .collect()
    ] == list(cases.values())


def test_listing_ids_and_photo_counts_respect_json_types(spark):
    id_cases = {
        "101": 101,
        '"0101"': 101,
        "-5": -5,
        '"-5"': None,
        "101.0": None,
        "1e2": None,
        "true": None,
        str(2**63): None,
    }
    photo_cases = {"[{}, null, 3]": 3, "[]": 0, "{}": 0, '"[1,2]"': 0, "null": 0}
    cards = [f'{{"nmID": {value}}}' for value in id_cases] + [
        f'{{"photos": {value}}}' for value in photo_cases
    ]
    records = (
        scan_cards(make_pages_df(spark, [f'{{"cards": [{",".join(cards)}]}}']))
        .orderBy("pos")
        .collect()
    )
    assert [row.listing_id for row in records[: len(id_cases)]] == list(
        id_cases.values()
    )
    assert [row.photo_count for row in records[len(id_cases) :]] == list(
        photo_cases.values()
    )


def test_oversized_values_do_not_drop_cards_or_mask_malformed_json(spark):
    long_number = "9" * 1200
    long_text = 'x\\"1' * 7_000_000
    cards = f'{{"nmID": {long_number}, "createdAt": "{long_number}"}}, {{"nmID": 7, "photos": [-0.{long_number}e5]}}'
    valid_bodies = [
        f'{{"cards": [{cards}]}}',
        f'{{"description": "{long_text}", "{"k" * 60_000}": 1, "cards": [{cards}]}}',
    ]
    malformed_bodies = [
        f'{{"cards": [{cards}], "n": {value}}}'
        for value in (f"0{long_number}", f"{long_number}.", f'"{long_number}\\q"')
    ]
    pages_df = make_pages_df(spark, valid_bodies + malformed_bodies)
    expected = [
        (page_no, *card)
        for page_no in (0, 1)
        for card in ((None, 0, long_number), (7, 1, ""))
    ]
    assert_same_rows(
        scan_cards(pages_df)
        .select("page_no", "listing_id", "photo_count", "created_at")
        .collect(),
        expected,
    )


def test_duplicate_json_keys_are_parsed_regardless_of_session_config(spark, configure):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    assert (
        scan_cards(make_pages_df(spark, ['{"cards": [{"nmID": 1, "nmID": 2}]}']))
        .first()
        .listing_id
        == 2
    )


def test_strict_validation_quarantines_and_then_fails(spark, output):
    with pytest.raises(BadPagesError, match="2 card pages .* page 1"):
        validate_card_pages(
            make_pages_df(spark, ["{}", "<html>", '{"error": true}']),
            output,
            strict=True,
        )
    quarantined = {
        (row["reason"], row["body"])
        for row in read_rows_from_files(f"{output}/card_quarantine")
    }
    assert quarantined == {("unreadable", "<html>"), ("error", '{"error": true}')}
    assert (
        validate_card_pages(make_pages_df(spark, ["{}"]), output, strict=True).count()
        == 1
    )


@pytest.mark.parametrize(
    ("texts", "state", "rows"),
    [
        ([], CacheState.MISSING, []),
        ([None], CacheState.USABLE, []),
        (
            ["h\n1;5;then\n2; ;now", "h\n 1 ;07\n;junk"],
            CacheState.USABLE,
            [("1", 7, ""), ("2", 0, "now")],
        ),
        (["h\n1;5.0", "h\n1;5"], CacheState.DAMAGED, []),
        (["h\n1;1234567890"], CacheState.DAMAGED, []),
    ],
)
def test_card_cache(spark, texts, state, rows):
    cache = load_card_cache(
        make_source_df(
            spark,
            "dropped_files",
            [make_dropped_file(n, "card_cache", t) for n, t in enumerate(texts)],
        )
    )
    assert cache.state is state
    assert_same_rows(cache.rows.collect(), rows)


def test_snapshot_is_overwritten_only_on_success(
    spark, awkward_dir, example_dir, output, caplog
):
    caplog.set_level(logging.INFO, "shelfpulse")
    card_snapshot_refresh(spark, awkward_dir, output=output)
    saved_rows = card_snapshot_refresh(spark, example_dir, output=output).collect()
    assert [row.listing_id for row in saved_rows] == [101, 102, 103, 104, 105, 108, 110]
    assert saved_rows[0] == (101, 5, "2024-01-15T23:30:00Z") and saved_rows[2] == (
        103,
        0,
        "",
    )
    assert "2 listings found, 5 not found" in caplog.text

    with pytest.raises(BadPagesError):
        card_snapshot_refresh(spark, awkward_dir, strict=True, output=output)
    assert read_card_snapshot(spark, output).collect() == saved_rows


def test_history_merge_extends_closes_and_inserts_versions(spark, output):
    crawls = [
        make_page(1, {7: 3, 8: 1}),
        make_page(2, {7: 3}),
        make_page(3, {7: 5}),
        make_page(4, {7: 3}),
    ]
    merge_card_history(make_source_df(spark, "card_pages", crawls[:1]), output)
    history_df = merge_card_history(
        make_source_df(spark, "card_pages", crawls[1:]), output
    )
    day1, _, day3, day4 = (datetime(2026, 4, day) for day in range(1, 5))
    assert_same_rows(
        history_df.drop("updated_at").collect(),
        [
            (7, 1, 3, 2, day1, day3),
            (7, 2, 5, 1, day3, day4),
            (7, 3, 3, 1, day4, None),
            (8, 1, 1, 1, day1, None),
        ],
    )


def test_incremental_history_merge_is_idempotent(
    spark, awkward_dir, output, as_on_a_cluster
):
    pages_df = Tables(spark, awkward_dir)["card_pages"]
    for last_page in (150, 300, 1000, 1000):
        history_df = merge_card_history(
            pages_df.filter(F.col("page_no") <= last_page), output
        )
    assert_matches_sql(
        history_df, awkward_dir, build_reference_sql("card_change_history")
    )


def test_history_merge_handles_out_of_order_pages(spark, awkward_dir, output):
    pages_df = Tables(spark, awkward_dir)["card_pages"]
    batches = [
        pages_df.filter(F.pmod(F.xxhash64("page_no"), F.lit(3)) == bucket)
        for bucket in range(3)
    ]
    merge_card_history(batches[0], output)
    with stopped_at(VersionedTable, "upsert"):
        merge_card_history(batches[1], output)
    merge_card_history(batches[2], output)
    assert_matches_sql(
        merge_card_history(batches[1], output),
        awkward_dir,
        build_reference_sql("card_change_history"),
    )


def test_photo_audit_preserves_input_order_across_file_splits(
    spark, example_dir, output, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1024"})
    unknown_ids = [str(number) for number in range(3000, 2000, -1)]
    (tmp_path / "z.txt").write_text("\n".join(["see 0102,", *unknown_ids]))
    (tmp_path / "a.txt").write_text("101; 10; 102")
    id_list_df = scan_id_list(spark, [str(tmp_path / "z.txt"), str(tmp_path / "a.txt")])
    run_photo_audit(id_list_df, Tables(spark, example_dir)["card_pages"], output)

    assert [
        tuple(row.values()) for row in read_rows_from_files(f"{output}/photos_found")
    ] == [("102", 1, 0), ("101", 1002, 3)]
    assert [
        row["listing_id"] for row in read_rows_from_files(f"{output}/photos_not_found")
    ] == [*unknown_ids, "10"]


def test_photo_audit_fails_on_missing_file_or_empty_id_list(
    spark, empty_dir, output, tmp_path
):
    with pytest.raises(FileNotFoundError, match="absent.txt"):
        scan_id_list(spark, [str(tmp_path / "absent.txt")])
    with pytest.raises(ValueError, match="no listing id"):
        photo_audit(spark, empty_dir, output)
