"""Small tables of edge-case values: nulls, blanks, duplicates, negative counts, ties and malformed text.

All data, including the malformed JSON and the personal names, is synthetic.
"""

from __future__ import annotations

import json
import random
import unicodedata
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NFD_TEXT = unicodedata.normalize("NFD", "Crème")

CODES = [f"SKU{n}" for n in range(30)]
ITEMS = [
    *CODES,
    *["SKU0"] * 10,
    "sku1",
    "sku2  ",
    " SKU3",
    "SKU4\t",
    "жук",
    "ЖУК ",
    "",
    "  ",
    None,
]
LISTINGS = [*range(100, 130), *[100] * 8, 0, -7, 2**63 - 1, None, None]
SIZES = ["S", "M", "L", "XL", "XXL", "3XL", "s ", " S", "", " ", None]
GROUP_CODES = ["001", "001", "002", "003", "", None]
GROUP_NAMES = ["Shirts", "SHIRTS", f"Shirts{NBSP}", "Crème", NFD_TEXT, "Сапоги", None]
BRANDS = [
    "Acme",
    "ACME",
    " Acme",
    "Ёлка",
    'Say "hi", or\nnot',
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "",
    None,
]
PEOPLE = ["Ann Example", " Bo Example ", "Вера Пример", "a/b=c", "", WIDE_SPACE, None]
WAREHOUSES = ["East", "east", "", None]
MARKETPLACES = [*["alpha"] * 6, "beta", "beta", "beta", "gamma", ""]
POSTINGS = [
    *(f"post-{n}" for n in range(40)),
    *["post-0"] * 15,
    "POST-1",
    "post-1 ",
    "",
    None,
    None,
]

LAST_DAY = date(2026, 4, 12)
SUNDAYS = [LAST_DAY - timedelta(weeks=n) for n in (0, 0, 0, 1, 2, 3, 4, 9)]
RECENT_DAYS = [LAST_DAY - timedelta(days=n) for n in range(-1, 16)]
DAYS = [*SUNDAYS * 3, *RECENT_DAYS, date(1999, 12, 31), date(2030, 1, 1), None]
LOAD_TIMES = [
    datetime(2026, 4, 14, 3) - timedelta(days=n)
    for n in (0, 1, 2, 7, 14, 15, 28, 40, 55, 70)
]
LOAD_TIMES += [
    LOAD_TIMES[0] - timedelta(days=14, microseconds=1),
    datetime(2026, 3, 29, 2, 30),
]
AMOUNTS = [
    *map(
        Decimal,
        (
            "0.00",
            "0.01",
            "0.61",
            "-0.61",
            "1.83",
            "12.20",
            "99.99",
            "-250.00",
            "123456.78",
        ),
    ),
    None,
]
QUANTITIES = [0, 1, 1, 2, 5, 9, 20, 40, -3, None]

CARD_TIMES = [
    "2026-04-01T10:30:00Z",
    "2026-04-05T23:59:59.123456",
    "2026-4-8T1:2:3",
    "2026-03-14T00:00:00Z",
    "2025-10-15T00:00:00Z",
    "2024-02-30T10:30:00Z",
    "2026-04-02T24:00:00Z",
    "2026-04-03T10:30:00.1234567Z",
    "2026-04-04T10:30:00+03:00",
    "2026-04-06T10:30:00Z\n",
    "2026-04-07",
    "15.03.2026",
    "31.02.2026",
    "",
    20260401,
    ["2026-04-01"],
    None,
]
MALFORMED_PAGES = [
    None,
    "",
    "null",
    "<html>gateway</html>",
    '[{"cards": [{"nmID": 100}]}]',
    '{"cards": [{"nmID": 100',
    '{"cards": [{"nmID": 100}]} and more',
    '{"cards": [{"nmID": 100}]}, 5',
    '{"cards": "[1, 2]"}',
    '{"cards": {"nmID": 100}}',
    '{"cards": null, "errorText": "timeout"}',
    '{"Cards": [{"nmID": 100}]}',
    '{"error": true, "errorText": "Gateway TIMEOUT", "cards": [{"nmID": 100}]}',
    '{"error": true, "errorText": ["timeout"]}',
    '{"error": "true", "cards": [{"nmID": 101, "photos": [1]}]}',
    ' {"error": 1, "cards": [null, 7, "card", [], {}, {"nmid": 102}]}\n',
]
ID_TOKENS = [
    "100",
    "0101",
    "102.0",
    "103.9",
    "1.04e2",
    "+105",
    "-7.5",
    ".5",
    "106.",
    "000",
    "nan",
    "12d",
    "0x10",
    "1e15",
]
ID_TOKENS += [
    "1e999",
    "9223372036854775807",
    "9" * 40,
    "١٢٣",
    "№107",
    f"108{NBSP}109",
    "catalog/110/detail",
    "",
]


def _rows(rng: random.Random, count: int, **pools: Sequence) -> list[dict]:
    """Generate rows by sampling each column from its pool, then duplicate every tenth row."""
    rows = [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]
    return rows + rows[::10]


def _add_round_robin_column(
    rows: list[dict], column: str, pool: Sequence
) -> list[dict]:
    """Return the rows with ``column`` added, assigning values from ``pool`` in round-robin order."""
    return [{**row, column: pool[index % len(pool)]} for index, row in enumerate(rows)]


def _generate_sheet(
    rng: random.Random, header: str, line_count: int, *pools: Sequence
) -> str:
    """Generate semicolon-delimited text with blank lines, missing or extra fields, and LF or CRLF line endings."""
    rows = [
        [rng.choice(pool) or "" for pool in pools] + ["surplus"]
        for _ in range(line_count)
    ]
    field_counts = [*[len(pools)] * 8, 0, 1, 2, len(pools) + 1]
    return rng.choice(["\n", "\r\n"]).join(
        [header, *(";".join(row[: rng.choice(field_counts)]) for row in rows), ""]
    )


def _generate_card_pages(rng: random.Random) -> list[dict]:
    listing_ids = [
        *LISTINGS,
        "101",
        "0102",
        " 103",
        "-104",
        "105\n",
        106.0,
        True,
        2**63,
        str(2**63),
        [107],
    ]
    photos = [
        *([{"big": "x"}] * n for n in (0, 1, 3, 3, 3, 3, 5)),
        [None, 1, "x"],
        "[1, 2]",
        {"big": "x"},
        None,
    ]
    cards = [
        _rows(
            rng,
            12,
            nmID=listing_ids,
            photos=photos,
            createdAt=CARD_TIMES,
            updatedAt=CARD_TIMES,
        )
        for _ in range(20)
    ]
    cards = [
        _add_round_robin_column(page, "vendorCode", [5, " ", *ITEMS][n:])
        for n, page in enumerate(cards)
    ]
    bodies = [
        *(json.dumps({"cards": page, "error": False}) for page in cards),
        *MALFORMED_PAGES,
    ]
    page_numbers = rng.sample(range(-5, 500), len(bodies))
    return [
        {"page_no": n, "fetched_at": rng.choice(LOAD_TIMES), "body": body}
        for n, body in zip(page_numbers, bodies, strict=True)
    ]


def _generate_dropped_files(rng: random.Random) -> list[dict]:
    labels = [
        f"{code} {name}" for code in ("001", " 002", "003") for name in GROUP_NAMES
    ] + [WIDE_SPACE, ""]
    listing_ids = [
        *map(str, range(100, 120)),
        " 101 ",
        f"102{NBSP}",
        "0103",
        "104.0",
        "word",
        "",
    ]
    timestamps = [ts for ts in CARD_TIMES if isinstance(ts, str) and "\n" not in ts]
    cells = [
        "",
        " ",
        "12",
        " 12.5 ",
        "-3",
        "+0.25",
        "1,5",
        "n/a",
        "12.",
        ".5",
        "1e3",
        "1234567890",
        "7\t",
    ]
    transfer_pools = (
        ["t"],
        ["North", "north", "North ", ""],
        MARKETPLACES,
        ITEMS,
        SIZES,
        ["5", "007", " 5", "-1", "many", ""],
    )
    files = [
        ("managers", _generate_sheet(rng, "Группа;Manager", 20, labels, PEOPLE)),
        (
            "managers",
            _generate_sheet(
                rng,
                f"Manager;retail group;ФИО;{NBSP}ГРУППА ;фио",
                60,
                PEOPLE,
                labels,
                PEOPLE,
                labels,
                PEOPLE,
            ),
        ),
        (
            "card_cache",
            _generate_sheet(
                rng,
                "listing;photos;created",
                30,
                listing_ids,
                ["", "1", " 4 ", "012"],
                timestamps,
            ),
        ),
        (
            "card_cache",
            _generate_sheet(rng, "listing;photos", 10, listing_ids, ["", "7"])
            + ";not a count",
        ),
        *(
            (
                "depot_stock",
                _generate_sheet(rng, "header", 40, ITEMS, SIZES, ["box"], *[cells] * 7),
            )
            for _ in range(3)
        ),
        *(
            ("inbound", _generate_sheet(rng, "header", 25, *transfer_pools))
            for _ in range(5)
        ),
        *(
            (
                "id_list",
                "".join(
                    token + rng.choice(" ,;\t\n\v")
                    for token in rng.sample(ID_TOKENS, 15)
                ),
            )
            for _ in range(4)
        ),
        *(
            (kind, text)
            for kind in ("card_cache", "depot_stock", "inbound", "id_list", "other")
            for text in (None, "", "header")
        ),
    ]
    return [
        {
            "file_no": n,
            "kind": kind,
            "dropped_at": rng.choice(LOAD_TIMES[:2]),
            "text": text,
        }
        for n, (kind, text) in enumerate(files)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    price_updates = [
        *_rows(
            rng,
            30,
            offer_id=["a", "A", "b", "c", "", None],
            updated_at=[*LOAD_TIMES[:2], None],
            buyer_price=AMOUNTS,
            seller_price=AMOUNTS,
        ),
        None,
    ]
    operations = _rows(
        rng,
        300,
        posting_id=POSTINGS,
        operation_type=[
            "delivered",
            "delivered",
            "returned",
            "reversed",
            "acquiring",
            "acquiring",
            "promotion",
            "storage",
            "Delivered",
            None,
        ],
        operation_date=DAYS,
        accrual=AMOUNTS,
        commission=AMOUNTS,
        amount=AMOUNTS,
        skus=[None, [], *(rng.choices(LISTINGS, k=3) for _ in range(30))],
        loaded_at=LOAD_TIMES,
    )
    return {
        "assortment": _rows(
            rng,
            120,
            item_id=ITEMS,
            entity=[*["main"] * 9, "export", None],
            item_class=[*["goods"] * 9, "service", None],
            business_group=[
                "Apparel",
                "Apparel",
                "Footwear",
                "apparel",
                "Kidswear ",
                "",
                None,
            ],
            department=["Tops", "Boots", None],
            group_code=GROUP_CODES,
            group_name=GROUP_NAMES,
            season=["Summer", f"{WIDE_SPACE}Summer\t", NBSP, None],
            brand=BRANDS,
            buyer=PEOPLE,
            collection=["SS26", "Core", "core", None],
        ),
        "barcodes": _rows(
            rng,
            140,
            barcode=["1"],
            item_id=ITEMS,
            entity=[*["main"] * 5, "export", None],
            size=SIZES,
        ),
        "group_owners": _rows(
            rng, 30, group_code=GROUP_CODES, brand=BRANDS, manager_name=PEOPLE
        ),
        "listings": _rows(
            rng,
            130,
            listing_id=LISTINGS,
            marketplace=MARKETPLACES,
            item_id=ITEMS,
            is_current=[1, 1, 1, 0, 2, None],
            category=["Shelf", "", None],
            parent_category=["Aisle", None],
            niche=["Niche", "niche", "", None],
            prices=[None, [], *(rng.sample(price_updates, 3) for _ in range(10))],
        ),
        "stock_daily": _add_round_robin_column(
            _rows(
                rng,
                2500,
                item_id=ITEMS,
                dt=DAYS,
                marketplace=MARKETPLACES,
                size=SIZES,
                qty=QUANTITIES,
            ),
            "warehouse",
            WAREHOUSES,
        ),
        "funnel_daily": _rows(
            rng,
            900,
            listing_id=[*LISTINGS, 999],
            dt=DAYS,
            impressions=[0, 200, 400, 600, 1200, 4000, -200, None],
            clicks=[0, 0, 1, 4, 23, 160, -1, None],
            carts=QUANTITIES,
            orders=[0, 0, 0, 1, 2, 23, -1, None],
            buyouts=QUANTITIES,
            order_amount=AMOUNTS,
            loaded_at=LOAD_TIMES,
        )
        + [
            {
                "listing_id": 555,
                "dt": LAST_DAY,
                "clicks": 1,
                "orders": 10**6,
                "loaded_at": LOAD_TIMES[0],
            }
        ],
        "card_pages": _generate_card_pages(rng),
        "dropped_files": _generate_dropped_files(rng),
        "sale_ledger": _rows(
            rng,
            300,
            item_id=[*ITEMS, "UNKNOWN"],
            doc_type=["sale", "sale", "sale", "return", "Sale", "", None],
            sale_date=DAYS,
            warehouse=WAREHOUSES,
            qty=QUANTITIES,
            retail_price=AMOUNTS,
            discounted_price=AMOUNTS,
            commission_pct=[Decimal("50.00"), Decimal("12.35"), None],
            payout=AMOUNTS,
            logistics=AMOUNTS,
            loaded_at=LOAD_TIMES,
        ),
        "settlements": [
            {**operation, "operation_id": n} for n, operation in enumerate(operations)
        ],
        "postings": _rows(
            rng,
            100,
            posting_id=POSTINGS,
            marketplace=["beta", "gamma"],
            item_id=ITEMS,
            order_date=DAYS,
            status=["delivered", "delivered", "Delivered", "cancelled", None],
            qty=QUANTITIES,
            unit_price=AMOUNTS,
            vat=[
                *["10", " 10 ", "+010"] * 5,
                "10.0",
                "10%",
                "10\n",
                "\t10",
                "20",
                "22",
                "",
                None,
            ],
            cost=AMOUNTS,
            loaded_at=LOAD_TIMES,
        ),
        "unit_costs": _rows(
            rng,
            900,
            item_id=ITEMS[10:],
            partner=[*MARKETPLACES, None],
            dt=DAYS,
            cost_gross=AMOUNTS,
            cost_net=AMOUNTS,
            loaded_at=LOAD_TIMES[:3],
        ),
    }
