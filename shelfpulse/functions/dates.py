"""Calendar helpers and product-card date parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.functions.text import is_full_match

DISPLAY_FORMAT = "dd.MM.yyyy"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_CARD_TIMESTAMP_PATTERN = (
    _YEAR_PATTERN
    + r"-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9](\.[0-9]{1,6})?Z?"
)
_DISPLAY_DATE_PATTERN = rf"([0-9]{{2}})\.([0-9]{{2}})\.({_YEAR_PATTERN})"


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def card_date(created_at: Column) -> Column:
    """Format a card timestamp as a display date without time zone conversion. Unparseable text is left unchanged."""
    day = F.when(
        is_full_match(created_at, _CARD_TIMESTAMP_PATTERN),
        F.substring_index(created_at, "T", 1).try_cast("date"),
    )
    return F.coalesce(F.date_format(day, DISPLAY_FORMAT), created_at, F.lit(""))


def parse_display_date(text: Column) -> Column:
    """Parse a dd.MM.yyyy date, returning null if the format or date is invalid."""
    return F.when(
        is_full_match(text, _DISPLAY_DATE_PATTERN),
        F.regexp_replace(text, _DISPLAY_DATE_PATTERN, "$3-$2-$1"),
    ).try_cast("date")


def leading_date(text: Column | str) -> Column:
    """Parse the yyyy-MM-dd prefix of ``text``, returning null if it is missing or invalid."""
    return F.regexp_extract(
        text, rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}", 0
    ).try_cast("date")
