"""Query tests on small synthetic datasets, with expected results calculated by hand independently of the reference SQL."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal as D
from pathlib import Path

import pytest

from shelfpulse.plans.registry import discover_queries
from tests.support import assert_same_rows, read_rows_from_files, write_tables
from tests.worked_example import LOADED_AT, make_dropped_file, build_example_tables

QUERIES = discover_queries()
EARLIER_MONDAY = date(2026, 3, 30)
SUN = date(2026, 4, 5)
MON = date(2026, 4, 6)
TUE = date(2026, 4, 7)
EARLY_TIME = datetime(2026, 4, 8)
DEPOT_HEADER = "item;size;type;1;2;3;4;5;6;7\n"


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_card_page(page_no: int, photo_count: int, updated_at: str) -> dict:
    card = {"nmID": 1, "photos": [{}] * photo_count, "updatedAt": updated_at}
    return {
        "page_no": page_no,
        "fetched_at": LOADED_AT,
        "body": json.dumps({"cards": [card]}),
    }


PRICES = rows(
    "offer_id updated_at buyer_price seller_price",
    ("o1", EARLY_TIME, 99, 99),
    ("o1", LOADED_AT, 50, 70),
    ("o1", LOADED_AT, 60, None),
    ("o2", None, 5, 6),
    (None, LOADED_AT, 1, 1),
)
SHOP_TABLES = {
    "assortment": rows(
        "item_id entity item_class group_code brand season",
        ("hat", "main", "goods", "001", "Acme", "Summer"),
        ("HAT ", "main", "goods", "001", "acme", None),
        ("HAT", "export", "goods", "002", "Other", "Winter"),
    ),
    "group_owners": rows(
        "group_code brand manager_name", ("001", "Acme", "Ann"), ("001", "Zed", "Bo")
    ),
    "listings": rows(
        "marketplace listing_id item_id is_current category niche prices",
        ("alpha", 1, "hat", 1, "Hats", None, None),
        ("alpha", 1, "hat", 1, "Hats", None, None),
        ("alpha", 2, "HAT", 0, "Hats", None, None),
        ("alpha", 2, "SOCK", 1, None, None, None),
        ("beta", 7, "hat", 1, None, "caps", PRICES),
        ("beta", 7, "hat", 1, None, "headwear", None),
        ("beta", 8, "SOCK", 0, None, "socks", []),
    ),
    "funnel_daily": rows(
        "listing_id dt impressions clicks orders order_amount",
        (1, SUN, 200, 2, 1, 90),
        (1, MON, 100, 10, 2, 200),
        (1, MON, None, None, -1, -100),
        (2, MON, 600, 6, 2, 100),
        (1, TUE, 100, 4, 1, None),
        (99, TUE, 5, 5, 5, 5),
    ),
    "stock_daily": rows(
        "marketplace item_id dt qty",
        ("alpha", "hat", MON, 4),
        ("alpha", None, TUE, 9),
        ("beta", "SOCK", SUN, 1),
    ),
    "sale_ledger": rows(
        "item_id doc_type reason sale_date warehouse qty retail_price discounted_price commission_pct payout logistics",
        ("hat", "sale", "sale", MON, "North", 2, 300, D("100.10"), 5, 200, 10),
        ("HAT ", "sale", "compensation", MON, "North", 0, 20, None, 5, 15, None),
        ("HAT", "return", "return", TUE, "North", 1, 150, 50, 10, 100, 5),
        ("HAT", "", "penalty", SUN, "", 9, 999, None, None, -61, None),
        (None, None, "storage", MON, None, None, None, None, None, -100, 30),
        (None, " ", "storage", TUE, None, None, None, None, None, 30, None),
    ),
    "settlements": rows(
        "operation_id posting_id operation_type operation_date accrual commission amount skus loaded_at",
        (
            1,
            "reduced",
            "delivered",
            MON,
            110,
            D("-12.20"),
            None,
            [7, None, 8, 7],
            LOADED_AT,
        ),
        (2, "mixed", "delivered", MON, 244, None, None, None, LOADED_AT),
        (3, "unknown", "returned", SUN, -122, None, None, [7], LOADED_AT),
        (4, "reduced", "acquiring", SUN, None, None, D("-2.44"), None, LOADED_AT),
        (5, "unknown", "acquiring", MON, None, None, -9, None, LOADED_AT),
        (6, None, "promotion", MON, None, None, -10, None, LOADED_AT),
    ),
    "postings": rows(
        "marketplace posting_id item_id order_date status qty unit_price vat cost",
        ("beta", "reduced", "hat", SUN, "delivered", 2, 55, " 010", 20),
        ("beta", "mixed", "hat", SUN, "delivered", 1, 200, "10", 30),
        ("beta", "mixed", "hat", SUN, "cancelled", 1, 44, "20", None),
        ("beta", "unpaid", "hat", SUN, "delivered", 1, 70, "22", 1),
        ("gamma", "g1", "sock", MON, "delivered", 3, 8, None, None),
        ("gamma", "g2", "hat", MON, "delivered", 1, None, None, None),
        ("gamma", "g3", "sock", MON, "returned", 5, 8, None, None),
    ),
    "unit_costs": rows(
        "partner item_id dt cost_gross cost_net loaded_at",
        ("alpha", "hat", MON, 61, None, LOADED_AT),
        ("beta", "hat", MON, 999, 900, EARLY_TIME),
        ("beta", "hat", MON, 122, 0, LOADED_AT),
        ("beta", "hat", SUN, 122, 40, EARLY_TIME),
        ("beta", "cap", SUN, None, None, EARLY_TIME),
    ),
    "card_pages": [
        make_card_page(1, 2, "2026-01-01T10:00:00Z"),
        make_card_page(2, 5, "2026-04-06T10:00:00Z"),
    ],
    "dropped_files": [
        make_dropped_file(
            1,
            "depot_stock",
            f"{DEPOT_HEADER}hat;S;shelf;2; 1.5 ;1,5\nHAT;M;shelf;3;-4\nsock;;shelf;1\n;;lost;9",
        ),
        make_dropped_file(
            2,
            "inbound",
            "header\n1;East;alpha;hat;;30\n2;;beta;hat;;10\n3;East;alpha;hat;;many",
        ),
        {
            **make_dropped_file(3, "inbound", "header\n1;East;alpha;hat;;"),
            "dropped_at": EARLY_TIME,
        },
    ],
}
SHOP_EXPECTED = {
    "net_units": [
        ("HAT", MON, 2, 1, 1),
        ("HAT", EARLIER_MONDAY, 0, 0, 0),
        (None, MON, 0, 0, 0),
    ],
    "net_gmv": [(SUN, 0, 0, 0), (MON, 320, 0, 320), (TUE, 0, 150, -150)],
    "avg_daily_price": [(MON, "HAT", 2, 160.0)],
    "sales_commission": [("HAT", D("150.10"), D("10.01")), (None, 0, 0)],
    "sales_by_warehouse": [
        ("North", 3, 2, 1, 115, 15),
        ("", 1, 0, 0, -61, 0),
        (None, 2, 0, 0, -70, 30),
    ],
    "ledger_fees_by_reason": [
        (EARLIER_MONDAY, "penalty", 1, 0, 61, 61, 50),
        (MON, "storage", 2, 30, 70, 100, D("81.97")),
    ],
    "delivered_sales": [(MON, 2, 8)],
    "daily_orders_price": [
        (SUN, "HAT", 1, 90.0),
        (MON, "HAT", 4, 75.0),
        (MON, "SOCK", 2, 50.0),
        (TUE, "HAT", 1, None),
    ],
    "settlement_net_units": [(MON, 2, 0, 2), (SUN, 0, -2, -1)],
    "revenue_ex_vat": [(MON, 354, 300), (SUN, -122, -100)],
    "promo_ex_vat": [(MON, 10, D("8.20"))],
    "delivered_acquiring": [(SUN, 1, D("-2.44"))],
    "settlement_items": [
        (1, 0, "HAT", 7, "delivered", MON, "headwear"),
        (1, 3, "HAT", 7, "delivered", MON, "headwear"),
        (3, 0, "HAT", 7, "returned", SUN, "headwear"),
    ],
    "settlement_weekly_profit": [
        (MON, 300, 10, 0, D("8.20"), 70, 0, D("211.80")),
        (EARLIER_MONDAY, -100, 0, 2, 0, 0, 1, -102),
    ],
    "posting_match_by_age": [(7, False, 3, 2, 2 / 3), (8, True, 2, 1, 0.5)],
    "posting_reconciliation": [
        ("reduced", 1, 1, 110, 110, 0, "agreed", MON, False),
        ("mixed", 2, 1, 200, 244, 44, "mismatch", MON, False),
        ("unknown", 0, 1, 0, -122, -122, "no_order", SUN, True),
        ("unpaid", 1, 0, 70, 0, -70, "unsettled", SUN, True),
    ],
    "cross_marketplace_sales": [
        ("HAT", 1, 1, 1, 3, "alpha"),
        ("SOCK", 0, 0, 3, 3, "gamma"),
    ],
    "site_price": [("o1", LOADED_AT, 60, None), ("o2", None, 5, 6)],
    "sku_categories": [("HAT", 1, "Hats", None)] * 2,
    "brand_owner": [
        ("HAT", "001", "Acme", "Ann", "Bo", True),
        ("HAT", "001", "acme", None, "Bo", False),
    ],
    "assortment_conflicts": [("HAT", "brand", 2, "Acme", "acme")],
    "depot_stock_totals": [("HAT", 2.5, 1), ("SOCK", 1.0, 0)],
    "depot_stock_by_type": [
        ("wh1", "shelf", 6.0, 2, 0),
        ("wh2", "shelf", -2.5, 1, 0),
        ("wh3", "shelf", 0.0, 0, 1),
        *((f"wh{depot}", "shelf", 0.0, 0, 0) for depot in range(4, 8)),
    ],
    "inbound_share": [
        (LOADED_AT, "East", 30, 0.75),
        (LOADED_AT, "", 10, 0.25),
        (EARLY_TIME, "East", 0, None),
    ],
    "unit_cost_ex_vat": [
        ("HAT", MON, EARLY_TIME, 900.0, "net"),
        ("HAT", MON, LOADED_AT, 100.0, "gross"),
        ("HAT", SUN, EARLY_TIME, 40.0, "net"),
        ("CAP", SUN, EARLY_TIME, None, "none"),
    ],
    "item_cost": [
        ("alpha", "HAT", 1, 50.0, 50.0),
        ("beta", "HAT", 2, 70.0, 100.0),
        ("beta", "CAP", 0, None, None),
    ],
    "item_daily_mart": [
        ("HAT", SUN, 200, 2, 1, 0, -61, 0, None, 90.0, None),
        ("HAT", MON, 700, 16, 3, 2, 215, 10, 4, 75.0, 50.0),
        ("HAT", TUE, 100, 4, 1, -1, -100, 5, 0, 75.0, 50.0),
    ],
    "join_coverage": [
        ("funnel_listing", 6, 5, 5 / 6),
        ("stock_item", 3, 1, 1 / 3),
        ("ledger_item", 6, 4, 4 / 6),
        ("alpha_cost", 2, 1, 0.5),
        ("beta_cost", 2, 1, 0.5),
    ],
    "photo_change_effect": [(1, 2, MON, 2, 5, 200, 100, 0.01, 0.04)],
    "secondary_listing_traffic": [("HAT", 2, 1, 200, 600, 2, 0.75)],
}

# Depot stock and inbound shipment files to use with the ten-item worked example.
SUPPLY_FILES = [
    make_dropped_file(
        2, "depot_stock", f"{DEPOT_HEADER}healthy;l;shelf;4\nhealthy;S;shelf;1"
    ),
    make_dropped_file(
        3, "inbound", "header\n1;East;alpha;healthy;S;20\n2;East;beta;healthy;S;99"
    ),
]
EXAMPLE_EXPECTED = {
    "missing_sizes": [
        ("HEALTHY", "L", 2000, None, 4.0),
        ("HEALTHY", "XL", 2000, None, 0.0),
        *(("BORDERLINE", size, 1200, None, 0.0) for size in ("XS", "M", "L", "XL")),
        ("SOLD-OUT", "S", 3000, None, 0.0),
    ],
    "stock_days_of_cover": [
        ("HEALTHY", 10, 30, 20, 5.0, 21.0, 35.0),
        ("BORDERLINE", 1, 10, 0, 0.0, 70.0, 70.0),
        ("ONE-SIZE", 3, 15, 0, 0.0, 35.0, 35.0),
        ("SCARCE", 15, 9, 0, 0.0, 4.2, 4.2),
        *(
            (item, 0, qty, 0, 0.0, None, None)
            for item, qty in (("UNSEEN", 35), ("SOLD-OUT", 0), ("UNCLICKED", 12))
        ),
    ],
    "hierarchy_rollup": [
        *(
            (depth, None, None, None, 7, 2, 13299, 166, 29, 111, 166 / 13299, 29 / 166)
            for depth in range(3)
        ),
        (3, None, None, "001 Shirts", 3, 0, 6200, 142, 11, 40, 142 / 6200, 11 / 142),
        (3, None, None, "002 Shirts", 2, 1, 4100, 24, 18, 24, 24 / 4100, 0.75),
        (3, None, None, "003 Shirts", 1, 0, 1199, 0, 0, 35, 0.0, None),
        (3, None, None, "004 Shirts", 1, 1, 1800, 0, 0, 12, 0.0, None),
    ],
    "rates_by_photos_and_age": [
        (3, "old", 1, 0, 0.05, 0.1),
        (0, "old", 1, 0, 0.01, 1 / 12),
        (0, "unknown", 2, 2, 23 / 5800, 3 / 23),
    ],
}
EXPECTED = SHOP_EXPECTED | EXAMPLE_EXPECTED


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), SHOP_TABLES)


@pytest.fixture(scope="module")
def results(spark, shop_dir, tmp_path_factory):
    supply_dir = write_tables(
        tmp_path_factory.mktemp("supplied"),
        {**build_example_tables(), "dropped_files": SUPPLY_FILES},
    )

    def run_query(name: str) -> list:
        return QUERIES[name](
            spark, shop_dir if name in SHOP_EXPECTED else supply_dir
        ).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_posting_exceptions_include_only_mature_discrepancies(spark, shop_dir, output):
    QUERIES["posting_reconciliation"](spark, shop_dir, output=output)
    assert {
        row["posting_id"]
        for row in read_rows_from_files(f"{output}/posting_exceptions")
    } == {"unknown", "unpaid"}


def test_daily_mart_rebuild_removes_stale_partitions(
    spark, example_dir, shop_dir, output
):
    QUERIES["item_daily_mart"](spark, example_dir, output)
    assert_same_rows(
        QUERIES["item_daily_mart"](spark, shop_dir, output).collect(),
        EXPECTED["item_daily_mart"],
    )
    assert {partition.name for partition in Path(output, "item_days").glob("dt=*")} == {
        f"dt={day}" for day in (SUN, MON, TUE)
    }
