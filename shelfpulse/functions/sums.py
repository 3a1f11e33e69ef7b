"""Aggregates that treat nulls and missing rows as zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 if there are no non-null values."""
    column = F.col(value) if isinstance(value, str) else value
    return coalesce_zero(F.sum(column if where is None else F.when(where, column)))


def totals(*column_names: str, where: Column | None = None) -> list[Column]:
    """Return a :func:`total` for each column, aliased to its original name."""
    return [total(name, where).alias(name) for name in column_names]
