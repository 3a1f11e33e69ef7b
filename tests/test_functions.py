"""Tests for column expressions, using fixed cases and property-based comparisons with plain Python."""

from __future__ import annotations

import re
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfpulse.functions.cards import extra_photos
from shelfpulse.functions.dates import (
    card_date,
    leading_date,
    parse_display_date,
    week_start,
)
from shelfpulse.functions.money import Vat, ex_mixed_vat, ex_vat, is_reduced_rate
from shelfpulse.functions.rates import rate_band, rate_pct, safe_ratio
from shelfpulse.functions.text import (
    canonical_id,
    clean_code,
    extract_ids,
    group_label,
    normalize_key,
    summarize_values,
)
from tests.support import make_df

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate(spark, func, types: str, inputs) -> list:
    """Apply ``func`` to each row of ``inputs`` and collect the results. ``types`` holds semicolon-separated column types."""
    ddl = ", ".join(
        f"arg{n} {data_type}" for n, data_type in enumerate(types.split(";"))
    )
    df = make_df(
        spark, ddl, (row if isinstance(row, tuple) else (row,) for row in inputs)
    )
    return [row[0] for row in df.select(func(*map(F.col, df.columns))).collect()]


def assert_cases(spark, func, types: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, func, types, cases), strict=True)) == cases


def round_to_cents(value: Fraction) -> Decimal:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value >= 0 else -cents).scaleb(-2)


def test_clean_code_uppercases_and_trims_only_trailing_spaces(spark):
    assert_cases(
        spark,
        clean_code,
        "string",
        {"ab ": "AB", " ab": " AB", "ab\t": "AB\t", "  ": "", None: None},
    )


def test_group_label_keeps_separator_for_null_inputs(spark):
    assert_cases(
        spark,
        group_label,
        "string;string",
        {("003", None): "003 ", (None, None): " ", ("1", "Hats"): "1 Hats"},
    )


def test_normalize_key_applies_nfc_not_nfkc(spark):
    fullwidth_a = "\N{FULLWIDTH LATIN SMALL LETTER A}"
    assert_cases(
        spark,
        normalize_key,
        "string",
        {"\tИ\N{COMBINING BREVE} ": "й", fullwidth_a: fullwidth_a, None: ""},
    )


@few_examples
@given(
    st.lists(
        st.text(
            " \t\xa0aEéИиЁё\N{COMBINING BREVE}\N{COMBINING ACUTE ACCENT}\N{OHM SIGN}"
        ),
        min_size=30,
    )
)
def test_normalize_key_matches_python(spark, labels):
    expected = [unicodedata.normalize("NFC", label.strip()).lower() for label in labels]
    assert evaluate(spark, normalize_key, "string", labels) == expected


def test_canonical_id_parses_loosely_typed_ids(spark):
    valid_cases = {
        "123.0": 123,
        "123.9": 123,
        " 1e3 ": 1000,
        "-7.5": -7,
        "00123": 123,
        "999999999999999": 10**15 - 1,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "nan", "inf", "abc", "12d", "1e15", "1e999", "0x1p3", ".", "1\n"]
    )
    assert_cases(spark, canonical_id, "string", valid_cases | invalid_cases)


@few_examples
@given(st.lists(st.text("0017-., x٣"), min_size=30))
def test_extract_ids_matches_python(spark, texts):
    texts = ["007, 7; -12.5 000", *texts]
    expected = [
        [str(int(digits)) for digits in re.findall("[0-9]+", text)] for text in texts
    ]
    assert evaluate(spark, extract_ids, "string", texts) == expected


@pytest.mark.parametrize(
    ("count", "ending"), [(0, "all"), (1, "0"), (30, "28\n29"), (31, "29\n1 more")]
)
def test_summarize_values_truncates_long_lists(spark, count, ending):
    values = [str(n) for n in range(count)]
    [summary] = evaluate(
        spark,
        lambda array: summarize_values(array, F.size(array), 30),
        "array<string>",
        [values],
    )
    assert summary.endswith(ending)


def test_rate_pct_edge_cases(spark):
    cases = {
        (23, 4000): Decimal("0.58"),
        (-23, 4000): Decimal("-0.58"),
        (23, 160): Decimal("14.38"),
        (15, 1): Decimal("1500.00"),
        (5, 0): Decimal(0),
        (5, None): Decimal(0),
        (100_000, 1): None,
        (2**63 - 1, 1): None,
        (2**63 - 1, 2**63 - 1): Decimal(100),
    }
    assert_cases(spark, rate_pct, "bigint;bigint", cases)


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-9999, 9999), st.integers(-(10**6), 10**6).filter(bool)),
        min_size=50,
    )
)
def test_rate_pct_matches_exact_arithmetic(spark, pairs):
    expected = [
        round_to_cents(Fraction(100 * numerator, denominator))
        for numerator, denominator in pairs
    ]
    assert evaluate(spark, rate_pct, "bigint;bigint", pairs) == expected


@few_examples
@given(
    st.lists(st.tuples(*[st.decimals(-(10**15), 10**15, places=2)] * 2), min_size=50)
)
def test_vat_removal_matches_exact_arithmetic(spark, pairs):
    types = "decimal(18,2);decimal(18,2)"
    standard_divisor = Fraction("1.22")
    reduced_divisor = Fraction("1.10")
    expected_mixed = [
        round_to_cents(
            Fraction(standard) / standard_divisor + Fraction(reduced) / reduced_divisor
        )
        for standard, reduced in pairs
    ]
    assert evaluate(spark, ex_mixed_vat, types, pairs) == expected_mixed
    expected_standard = [
        round_to_cents(Fraction(gross) / standard_divisor) for gross, _ in pairs
    ]
    assert (
        evaluate(spark, lambda gross, _: ex_vat(gross), types, pairs)
        == expected_standard
    )


def test_vat_rate_is_configurable(spark):
    assert_cases(
        spark,
        lambda gross: ex_vat(gross, Vat(standard_pct=20)),
        "decimal(18,2)",
        {Decimal(120): Decimal(100)},
    )


def test_is_reduced_rate_matches_only_integer_ten(spark):
    non_matching_cases = dict.fromkeys(
        ["10.0", "10%", "10\n", "-10", "110", "20", "", None], False
    )
    assert_cases(
        spark,
        is_reduced_rate,
        "string",
        dict.fromkeys(["10", " 10 ", "+010"], True) | non_matching_cases,
    )


def test_rate_band_upper_bounds_are_exclusive(spark):
    cases = {
        (0.49, 1.0): "low",
        (0.5, 1.0): "mid",
        (1.0, 1.0): "high",
        (0.0, 0.0): "high",
        (0.0, None): None,
    }
    assert_cases(
        spark,
        lambda rate, benchmark: rate_band(rate, benchmark, 0.5),
        "double;double",
        cases,
    )


def test_safe_ratio_returns_zero_for_zero_denominator_or_null_numerator(spark):
    assert_cases(
        spark, safe_ratio, "bigint;bigint", {(1, 4): 0.25, (1, 0): 0.0, (None, 4): 0.0}
    )


def test_extra_photos_is_never_negative(spark):
    assert_cases(
        spark, lambda count: extra_photos(count, 2), "int", {5: 3, 2: 0, 1: 0, None: 0}
    )


def test_card_date_formats_only_supported_timestamps(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    supported = [
        "2024-01-15T23:30:00Z",
        "2024-01-15T10:30:00.12Z",
        "2024-01-15T00:00:00",
        "2024-1-15T1:2:3.123456",
    ]
    unsupported = [
        "2024-01-15",
        "2024-01-15T10:30:00+03:00",
        "2024-02-30T10:30:00Z",
        "2024-01-15T10:30:00.1234567Z",
        "",
    ]
    unsupported += [
        "2024-01-15T24:00:00",
        "2024-01-15T10:30:60",
        "0000-01-15T10:30:00",
        "2024-01-15T10:30:00Z\n",
    ]
    assert_cases(
        spark,
        card_date,
        "string",
        dict.fromkeys(supported, "15.01.2024")
        | {text: text for text in unsupported}
        | {None: ""},
    )


@few_examples
@given(st.lists(st.datetimes(min_value=datetime(1, 1, 1)), min_size=30))
def test_card_date_round_trip(spark, timestamps):
    texts = [ts.isoformat() for ts in timestamps]
    assert evaluate(
        spark, lambda text: parse_display_date(card_date(text)), "string", texts
    ) == [ts.date() for ts in timestamps]
    assert evaluate(spark, leading_date, "string", texts) == [
        ts.date() for ts in timestamps
    ]


def test_weeks_start_on_monday(spark):
    assert_cases(
        spark,
        week_start,
        "date",
        {
            date(2026, 4, 12): date(2026, 4, 6),
            date(2026, 4, 13): date(2026, 4, 13),
            None: None,
        },
    )
