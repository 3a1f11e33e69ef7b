"""Parse loosely typed JSON responses from the product-card service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.functions.sums import coalesce_zero
from shelfpulse.functions.text import is_full_match

# Fields whose JSON type matters stay variants. Photos are only counted, so their content is not kept.
_CARD_SCHEMA = "struct<nmID: variant, vendorCode: variant, photos: array<boolean>, createdAt: variant, updatedAt: variant>"
_RESPONSE_SCHEMA = (
    f"struct<error: variant, errorText: variant, cards: array<{_CARD_SCHEMA}>>"
)

# JSON string and number grammar. The derived patterns skip whole tokens to avoid matching inside a token.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![-+.\deE])"
_PRESERVED_FIELD_PATTERN = rf'"(?:nmID|vendorCode|createdAt|updatedAt|errorText)"\s*+:\s*+{_JSON_STRING_PATTERN}'
_LONG_STRING_PATTERN = rf'\G((?:[^"]++|{_PRESERVED_FIELD_PATTERN}|"(?:[^"\\]|\\.){{0,1000}}+")*+){_JSON_STRING_PATTERN}'
_LONG_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN}|[-+.\deE]{{1,100}}+(?![-+.\deE]))*+){_JSON_NUMBER_PATTERN}'


def _replace_oversized_values(body: Column) -> Column:
    """Replace values that are too long for the parser with short placeholders. Invalid JSON stays invalid."""
    return F.regexp_replace(
        F.regexp_replace(body, _LONG_STRING_PATTERN, '$1""'),
        _LONG_NUMBER_PATTERN,
        "$1 0.5",
    )


def parse_json_with_hash(body: Column) -> Column:
    """Parse ``[body, hash of body]`` for use with :func:`extract_valid_response`.

    Spark stops after the first JSON value and ignores trailing text. The hash is the second element only
    if the body contains exactly one value. If parsing fails, retry with oversized values replaced, in case
    the only problem is an overlong description or number.
    """

    def try_parse(text: Column) -> Column:
        return F.try_parse_json(
            F.concat(
                F.lit("["),
                text,
                F.lit(","),
                F.xxhash64(body).cast("string"),
                F.lit("]"),
            )
        )

    return F.coalesce(try_parse(body), try_parse(_replace_oversized_values(body)))


def extract_valid_response(parsed_with_hash: Column, body: Column) -> Column:
    """Return the service response as a struct, or null unless ``body`` is exactly one valid JSON object."""
    hash_matches = F.try_variant_get(parsed_with_hash, "$[1]", "bigint") == F.xxhash64(
        body
    )
    return F.when(
        hash_matches, F.try_variant_get(parsed_with_hash, "$[0]", _RESPONSE_SCHEMA)
    )


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_json_true(value: Column) -> Column:
    """Check whether a JSON value is the boolean true, as opposed to 1 or "true"."""
    return F.to_json(value).eqNullSafe("true")


def card_listing_id(card: Column) -> Column:
    """Return ``nmID`` as a bigint if it is a JSON integer or digit string that fits in 64 bits, otherwise null."""
    raw_id = card["nmID"]
    is_integer = (F.schema_of_variant(raw_id) == "BIGINT") | is_full_match(
        json_string(raw_id), "[0-9]+"
    )
    return F.when(is_integer, raw_id.try_cast("bigint"))


def photo_count(card: Column) -> Column:
    """Count a card's photos, returning 0 if ``photos`` is missing or not an array."""
    return coalesce_zero(F.array_size(card["photos"]))


def extra_photos(count: Column | str, offset: int) -> Column:
    """Count the photos beyond the ``offset`` standard photos included with every card."""
    return F.greatest(coalesce_zero(count) - offset, F.lit(0))
