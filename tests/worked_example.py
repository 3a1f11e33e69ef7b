"""Ten synthetic items with a hand-calculated expected report. Each item is named after the scenario it covers."""

from __future__ import annotations

import json
from datetime import date, datetime

from shelfpulse import ReportParams

PARAMS = ReportParams(run_date=date(2026, 4, 13))
LAST_DAY = PARAMS.period.end
LOADED_AT = datetime(2026, 4, 14, 3)

# Item ID -> (group code, catalog sizes, listing IDs, closing stock by size).
ITEMS = {
    "HEALTHY": ("001", ["S", "M", "L", "XL"], [101], {"S": 20, "M": 10, "L": 0}),
    "BORDERLINE": ("001", ["XS", "S", "M", "L", "XL"], [102, 902], {"S": 10}),
    "ONE-SIZE": ("002", [None], [103], {None: 15}),
    "SCARCE": ("002", [""], [104], {"": 9}),
    "UNSEEN": ("003", ["S"], [105], {"S": 30, "M": 5}),
    "DEAD": ("001", ["S"], [106], {"S": 0}),
    "UNLISTED": ("001", ["S"], [], {"S": 50}),
    "SOLD-OUT": ("001", ["S"], [108], {}),
    "SERVICE": ("001", ["S"], [109], {"S": 50}),
    "UNCLICKED": ("004", ["S"], [110], {"S": 12}),
}
# Each row is (listing ID, day of April, impressions, clicks, orders).
TRAFFIC = [
    (101, 5, 9999, 999, 99),
    (101, 6, 1000, 60, 6),
    (101, 12, 1000, 40, 4),
    (101, 13, 9999, 999, 99),
    (102, 12, 1200, 12, 1),
    (902, 12, 5000, 500, 50),
    (103, 12, 4000, 23, 3),
    (104, 12, 100, 1, 15),
    (105, 12, 1199, None, None),
    (108, 12, 3000, 30, 0),
    (109, 12, 5000, 50, 5),
    (110, 12, 1800, 0, 0),
]


def make_page(
    page_no: int, photo_counts: dict[int, int], created_at: str = "2024-01-15T23:30:00Z"
) -> dict:
    """Build a raw card page record with the given number of photos per listing."""
    cards = [
        {"nmID": listing, "photos": [{}] * count, "createdAt": created_at}
        for listing, count in photo_counts.items()
    ]
    return {
        "page_no": page_no,
        "fetched_at": datetime(2026, 4, page_no),
        "body": json.dumps({"cards": cards}),
    }


def make_dropped_file(file_no: int, kind: str, text: str | None) -> dict:
    return {"file_no": file_no, "kind": kind, "dropped_at": LOADED_AT, "text": text}


def build_example_tables() -> dict[str, list[dict]]:
    tables = {
        name: [] for name in ("assortment", "barcodes", "listings", "stock_daily")
    }
    for item, (group, sizes, listings, stock) in ITEMS.items():
        catalog_key = {"item_id": item, "entity": "main"}
        marketplace_key = {"item_id": item.lower() + " ", "marketplace": "alpha"}
        labels = {
            "group_code": group,
            "group_name": "Shirts",
            "buyer": f"Buyer {group}",
        }
        tables["assortment"].append(
            {
                **catalog_key,
                **labels,
                "item_class": "service" if item == "SERVICE" else "goods",
            }
        )
        tables["barcodes"] += [
            {**catalog_key, "barcode": "1", "size": size} for size in sizes
        ]
        tables["listings"] += [
            {**marketplace_key, "listing_id": listing} for listing in listings
        ]
        tables["stock_daily"] += [
            {**marketplace_key, "dt": LAST_DAY, "size": size, "qty": qty}
            for size, qty in stock.items()
        ]
    tables["funnel_daily"] = [
        {
            "listing_id": listing,
            "dt": date(2026, 4, day),
            "impressions": impressions,
            "clicks": clicks,
            "orders": orders,
            "loaded_at": LOADED_AT,
        }
        for listing, day, impressions, clicks, orders in TRAFFIC
    ]
    tables["group_owners"] = [
        {"group_code": "001", "manager_name": name}
        for name in ("Owner A", "Owner B", None)
    ]
    # The last page simulates a failed call to the card service.
    error_page = {**make_page(3, {}), "body": '{"error": true, "errorText": "timeout"}'}
    tables["card_pages"] = [
        make_page(1, {101: 3, 102: 0}),
        make_page(2, {101: 5, 777: 9}),
        error_page,
    ]
    tables["dropped_files"] = [
        make_dropped_file(
            1,
            "managers",
            "Группа;ФИО\n001 Shirts;Old Manager\n 001 SHIRTS ;New Manager\n001 Shirts;",
        )
    ]
    return tables
