"""Tests for report periods and parameters."""

from __future__ import annotations

from datetime import date

import pytest

from shelfpulse.params import Period, ReportParams, get_weekly_dates

MONDAY = date(2026, 4, 13)


def test_default_period_is_week_before_run_date():
    period = ReportParams(MONDAY).period
    assert period == Period(date(2026, 4, 6), date(2026, 4, 12))
    assert (period.days, period.report_date, period.label) == (
        7,
        MONDAY,
        "06.04.2026 — 12.04.2026",
    )


def test_single_day_period_with_zero_offset_is_run_date():
    assert ReportParams(MONDAY, period_days=1, offset_days=0).period == Period(
        MONDAY, MONDAY
    )


@pytest.mark.parametrize(
    "bad",
    [
        {"period_days": 0},
        {"offset_days": -1},
        {"filters": {"brand": "Acme"}},
        {"filters": {"season": [1]}},
    ],
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError, match="must"):
        ReportParams(MONDAY, **bad)


def test_saved_settings_fall_back_to_defaults():
    settings = {"min_stock": 3, "period_days": None, "window_size": "800x600"}
    assert ReportParams.from_settings(MONDAY, settings) == ReportParams(
        MONDAY, min_stock=3
    )


def test_weekly_dates_stop_at_last_run_date():
    assert get_weekly_dates(date(2026, 3, 30), date(2026, 4, 15)) == [
        date(2026, 3, 30),
        date(2026, 4, 6),
        MONDAY,
    ]
    with pytest.raises(ValueError, match="before"):
        get_weekly_dates(MONDAY, date(2026, 4, 6))
