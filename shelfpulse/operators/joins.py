"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.sums import total

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def drop_null_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of ``keys``. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return rows.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has one or a few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    A table just aggregated on the join key does not, so with plain equality a hot key stays in one task.
    Null-safe equality makes Spark reshuffle the aggregated table, which enables the split. Small tables
    are still broadcast automatically. ``where`` is an additional join condition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        table = drop_null_keys(table, *keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    condition = keys_match if where is None else keys_match & where
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Measure a materialized ``table`` and return whether it is small enough to broadcast."""
    size_bytes = table.agg(total(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``table`` if its measured size is small; otherwise a join shuffles it.

    Intended for aggregates that are joined back to their fact table. Spark estimates an aggregate to be about
    as large as its input, and would shuffle the whole fact table before learning the actual size.
    """
    return F.broadcast(table) if is_broadcastable(table) else table


def prefilter_by_keys(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter ``facts`` at the scan to the keys in the materialized ``lookup``, ahead of a later join with it.

    This is only an optimization. If the keys are too large to broadcast, ``facts`` is returned unfiltered.
    """
    keys = lookup.select(key)
    return (
        facts.join(F.broadcast(keys), key, "left_semi")
        if is_broadcastable(keys)
        else facts
    )


def zero_fill(rows: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 in the given metric columns, typically after an outer join."""
    return rows.fillna(0, subset=list(column_names))
