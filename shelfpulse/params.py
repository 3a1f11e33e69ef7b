"""Report periods and settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import date, timedelta
from typing import Any

MAIN_MARKETPLACE = "alpha"
SECOND_MARKETPLACE = "beta"
THIRD_MARKETPLACE = "gamma"

MAIN_ENTITY = "main"
GOODS = "goods"

FACETS = (
    "business_group",
    "department",
    "product_group",
    "season",
    "brand",
    "group_owner",
    "collection",
)
FILTER_NAMES = (*FACETS, "buyer")

WEEK = timedelta(days=7)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def report_date(self) -> date:
        """The date that identifies this period's report: the day after the period ends."""
        return self.end + timedelta(days=1)

    @property
    def label(self) -> str:
        return f"{self.start:%d.%m.%Y} — {self.end:%d.%m.%Y}"


def get_report_period(
    run_date: date, offset_days: int = 1, period_days: int = 7
) -> Period:
    """Return the report period, which ends ``offset_days`` before the run to allow for late-arriving data."""
    end = run_date - timedelta(days=offset_days)
    return Period(end - timedelta(days=period_days - 1), end)


def get_weekly_dates(first: date, last: date) -> list[date]:
    """Return dates at weekly intervals from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"the last run date {last} lies before the first, {first}")
    return [first + week * WEEK for week in range((last - first) // WEEK + 1)]


@dataclass(frozen=True)
class ReportParams:
    """Report configuration. The output is deterministic for the same parameters and input data.

    An item is flagged when its rate is below ``outlier_factor`` times a benchmark. ``photo_offset`` is the number
    of standard photos excluded from the photo count. An out-of-stock size in the snapshot still counts toward
    coverage, unless ``sizes_need_units`` is set. ``filters`` maps facets, or 'buyer', to the values to include.
    """

    run_date: date
    period_days: int = 7
    offset_days: int = 1
    min_stock: int = 10
    min_coverage_pct: int = 20
    min_impressions: int = 1200
    outlier_factor: float = 0.5
    photo_offset: int = 2
    sizes_need_units: bool = False
    filters: Mapping[str, Sequence[str]] = field(default_factory=dict)
    marketplace: str = MAIN_MARKETPLACE
    entity: str = MAIN_ENTITY
    item_class: str = GOODS

    def __post_init__(self) -> None:
        if self.period_days < 1:
            raise ValueError(
                f"the period must be at least one day long, not {self.period_days}"
            )
        if self.offset_days < 0:
            raise ValueError(
                f"the offset must not be negative, but is {self.offset_days}"
            )
        for name in FILTER_NAMES:
            values = self.filters.get(name, ())
            if not isinstance(values, list | tuple) or not all(
                isinstance(value, str) for value in values
            ):
                raise ValueError(f"the filter on {name} must be a list of text values")

    @classmethod
    def from_settings(cls, run_date: date, settings: Mapping[str, Any]) -> ReportParams:
        """Build parameters from saved user settings, using defaults for missing keys and ignoring unknown keys."""
        names = {parameter.name for parameter in fields(cls)} - {"run_date"}
        return cls(
            run_date,
            **{
                name: settings[name] for name in names if settings.get(name) is not None
            },
        )

    @property
    def period(self) -> Period:
        return self.period_of(self.run_date)

    def period_of(self, run_date: date) -> Period:
        """Return the report period for the given run date using these settings."""
        return get_report_period(run_date, self.offset_days, self.period_days)
