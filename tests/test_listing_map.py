"""Tests for the listing map audit, using synthetic listings that each exercise one outcome."""

from __future__ import annotations

import json

from shelfpulse.plans.catalog.queries import listing_map_repair
from tests.support import assert_same_rows, read_rows_from_files, write_tables
from tests.worked_example import LOADED_AT

LINKS = {
    1: ["hat", "HAT ", None],
    2: ["hat", "sock"],
    3: ["hat"],
    4: ["hat", " "],
    5: [None, "  "],
    None: ["hat"],
}
FIRST_CARDS = [(1, "sock"), (4, "hat"), (5, "hat"), (None, "hat"), (6, "old")]
LATER_CARDS = [
    (1, "Hat  "),
    ("2", "sock"),
    (3, " hat"),
    (4, 17),
    (5, " "),
    (6, "older"),
    (6, "belt"),
    (7, None),
]
TRAFFIC = [(1, 10, 1), (1, 10, 1), (6, 500, None), (9, None, -2), (None, 7, 7)]


def make_page(page_no: int, body: str) -> dict:
    return {"page_no": page_no, "fetched_at": LOADED_AT, "body": body}


def answer(cards: list[tuple], **extra_fields) -> str:
    return json.dumps(
        {
            "cards": [
                {"nmID": listing_id, "vendorCode": code} for listing_id, code in cards
            ],
            **extra_fields,
        }
    )


def test_audit_classifies_listings_and_proposes_links(spark, tmp_path, output):
    links = [
        ("alpha", listing_id, item_id)
        for listing_id, item_ids in LINKS.items()
        for item_id in item_ids
    ] + [("beta", 6, "belt")]
    tables = {
        "listings": [
            dict(zip(("marketplace", "listing_id", "item_id"), link, strict=True))
            for link in links
        ],
        "card_pages": [
            make_page(2, answer(LATER_CARDS)),
            make_page(1, answer(FIRST_CARDS)),
            make_page(3, answer([(1, "failed")], error=True)),
            make_page(
                4,
                '{"cards": [{"nmID": 8, "vendorCode": "first", "vendorCode": "last"}]}',
            ),
        ],
        "funnel_daily": [
            dict(zip(("listing_id", "impressions", "orders"), row, strict=True))
            for row in TRAFFIC
        ],
    }
    audit_df = listing_map_repair(
        spark, write_tables(tmp_path / "tables", tables), output
    )
    expected = [
        (1, 1, "HAT", "agreed", 20, 2),
        (2, 2, "SOCK", "shared", 0, 0),
        (3, 1, " HAT", "conflict", 0, 0),
        (4, 1, None, "unconfirmed", 0, 0),
        (5, 0, None, "unknown", 0, 0),
        (6, 0, "BELT", "recoverable", 500, 0),
        (7, 0, None, "unknown", 0, 0),
        (8, 0, "LAST", "recoverable", 0, 0),
        (9, 0, None, "unknown", 0, -2),
    ]
    assert_same_rows(audit_df.collect(), expected)
    proposed_links = (
        row.values() for row in read_rows_from_files(f"{output}/proposed_links")
    )
    assert_same_rows(proposed_links, [(6, "BELT", 500, 0), (8, "LAST", 0, 0)])
