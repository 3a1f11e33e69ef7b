"""Normalize codes, labels and loosely typed ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
UNICODE_SPACES = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SMALL_COUNT_PATTERN = "[0-9]{1,9}"
DECIMAL_NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# A double represents every integer below this limit exactly.
ID_LIMIT = 1e15


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def clean_code(code: Column | str) -> Column:
    """Normalize an item id or size by uppercasing it and trimming trailing spaces."""
    return F.upper(F.rtrim(code))


def clean_code_or_null(code: Column | str) -> Column:
    """Apply :func:`clean_code`, returning null if the result is empty."""
    return F.nullif(clean_code(code), F.lit(""))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(UNICODE_SPACES))


def normalize_key(label: Column | str) -> Column:
    """Strip, NFC-normalize and lowercase a manually entered label for use as a lookup key. Null becomes ''.

    Spark SQL has no Unicode normalization function, so this calls the ICU library that ships with Spark.
    """
    stripped = strip_whitespace(F.coalesce(label, F.lit("")))
    return F.lower(
        F.reflect(
            F.lit("com.ibm.icu.text.Normalizer"),
            F.lit("compose"),
            stripped,
            F.lit(False),
        )
    )


def group_label(code: Column | str, name: Column | str) -> Column:
    """Build a product group's display label by joining its code and name with a space. Null parts become ''."""
    return F.concat(
        F.coalesce(code, F.lit("")), F.lit(" "), F.coalesce(name, F.lit(""))
    )


def canonical_id(text: Column | str) -> Column:
    """Parse a listing id from a numeric string such as '123.0' or '1e3', truncating toward zero; null if invalid."""
    stripped = F.trim(text)
    number = F.when(
        is_full_match(stripped, DECIMAL_NUMBER_PATTERN), stripped.try_cast("double")
    )
    return F.when(F.abs(number) < ID_LIMIT, number.try_cast("bigint"))


def extract_ids(text: Column | str) -> Column:
    """Extract all ASCII digit sequences without leading zeros, keeping them as strings to avoid overflow."""
    return F.regexp_extract_all(text, F.lit("0*([0-9]+)"), 1)


def summarize_values(values: Column, value_count: Column, limit: int) -> Column:
    """List the first ``limit`` values, one per line, then the number omitted. Return 'all' if there are none."""
    suffix = F.when(
        value_count > limit,
        F.concat((value_count - limit).cast("string"), F.lit(" more")),
    )
    return F.when(
        value_count > 0, F.concat_ws("\n", F.slice(values, 1, limit), suffix)
    ).otherwise("all")
