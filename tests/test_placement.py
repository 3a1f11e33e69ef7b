"""Tests for stock placement against hand-computed results and exact largest-remainder apportionment."""

from __future__ import annotations

import random
from datetime import timedelta
from fractions import Fraction

from shelfpulse.operators.placement import (
    allocate_stock,
    plan_transfers,
    warehouse_units,
)
from shelfpulse.plans.common import PARAMS
from tests.support import assert_same_rows, make_df, make_source_df

FIRST = PARAMS.period.start
LAST = PARAMS.period.end
ONE_DAY = timedelta(1)
UNITS_DDL = "item_id string, warehouse string, stock_qty long, sold_units long"


def test_allocation_uses_only_closing_stock_and_period_sales(spark):
    stock = [
        ("hat", "a", "alpha", LAST, 3),
        ("HAT ", "a", "alpha", LAST, 4),
        ("hat", "c", "alpha", LAST, -2),
        ("hat", "", "alpha", LAST, 9),
        (" ", "a", "alpha", LAST, 9),
        ("hat", "a", "beta", LAST, 9),
        ("hat", "a", "alpha", LAST - ONE_DAY, 9),
        ("sock", "a", "alpha", LAST, 5),
    ]
    sales = [
        ("hat", "a", "sale", FIRST, 1),
        ("hat", "B", "sale", LAST, 1),
        ("hat", "a", "return", LAST, 1),
        ("hat", "a", "sale", FIRST - ONE_DAY, 9),
        ("hat", None, "sale", LAST, 9),
        ("sock", "B", "sale", LAST, None),
    ]

    def make_table(name: str, columns: str, rows: list[tuple]):
        return make_source_df(
            spark, name, [dict(zip(columns.split(), row, strict=True)) for row in rows]
        )

    units_df = warehouse_units(
        make_table("stock_daily", "item_id warehouse marketplace dt qty", stock),
        make_table("sale_ledger", "item_id warehouse doc_type sale_date qty", sales),
        PARAMS.period,
    )
    expected = [
        ("HAT", "a", 7, 1, 3, 4),
        ("HAT", "B", 0, 1, 4, -4),
        ("HAT", "c", 0, 0, 0, 0),
        ("SOCK", "a", 5, 0, 5, 0),
        ("SOCK", "B", 0, 0, 0, 0),
    ]
    assert_same_rows(allocate_stock(units_df).collect(), expected)


def test_targets_match_exact_apportionment_without_int64_overflow(spark):
    rng, rows, expected = random.Random(1), [], []
    for item in map(str, range(200)):
        qty_limit = rng.choice([3, 50, 10**17])
        units = {
            name: (rng.randrange(qty_limit), rng.randrange(1, qty_limit))
            for name in "aBcÉ"[: rng.randint(1, 4)]
        }
        total_stock, total_sold = map(sum, zip(*units.values(), strict=True))
        quotas = {
            name: Fraction(total_stock * sold_units, total_sold)
            for name, (_, sold_units) in units.items()
        }
        rounded_up = sorted(quotas, key=lambda name: (-(quotas[name] % 1), name))[
            : total_stock - sum(map(int, quotas.values()))
        ]
        for name, (stock_qty, sold_units) in units.items():
            target = int(quotas[name]) + (name in rounded_up)
            rows.append((item, name, stock_qty, sold_units))
            expected.append((*rows[-1], target, stock_qty - target))
    assert_same_rows(
        allocate_stock(make_df(spark, UNITS_DDL, rows)).collect(), expected
    )


def test_transfers_match_largest_surplus_to_largest_deficit_first(spark):
    surpluses = {
        "HAT": {"a": 7, "b": 2, "c": 2, "d": -5, "e": -4, "f": -2, "g": 0},
        "SOCK": {"a": 0},
    }
    rows = [
        (item, *entry)
        for item, by_warehouse in surpluses.items()
        for entry in by_warehouse.items()
    ]
    transfers_df = plan_transfers(
        make_df(spark, "item_id string, warehouse string, surplus long", rows)
    )
    expected = [
        ("HAT", "a", "d", 5),
        ("HAT", "a", "e", 2),
        ("HAT", "b", "e", 2),
        ("HAT", "c", "f", 2),
    ]
    assert_same_rows(transfers_df.collect(), expected)
