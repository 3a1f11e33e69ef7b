"""Helpers for text columns and for assigning unique row keys when ids are null or duplicated."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.joins import broadcast_if_small
from shelfpulse.operators.ordering import number_rows
from shelfpulse.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_of(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def utf8_of(name: str = "text") -> Column:
    return text_of(name).cast("binary")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_row_key(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Return the id, ``columns``, the input row as a ``row`` struct, and a unique, non-null ``row_key`` in id order.

    If the ids are already unique and non-null, they are used as keys and no text is shuffled. Otherwise rows are
    numbered by id, nulls last, with ties broken by a hash of ``columns``.
    """
    packed = df.select(
        F.col(id_column).cast("long").alias(id_column),
        *columns,
        F.struct("*").alias("row"),
    )
    id_counts = packed.groupBy(id_column).count()
    if id_counts.filter(F.col(id_column).isNull() | (F.col("count") > 1)).count() == 0:
        return packed.withColumn("row_key", F.col(id_column))
    # Use the input partition id as the final tiebreaker to avoid skew when many rows are identical.
    tiebreakers = {"content": F.xxhash64(*columns), "origin": F.spark_partition_id()}
    numbered = number_rows(
        packed.withColumns(tiebreakers),
        [],
        [F.asc_nulls_last(id_column), *tiebreakers],
        "row_key",
    )
    return materialize(numbered.drop(*tiebreakers))


def without(keyed_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join :func:`with_row_key` output with ``rejected_df`` on ``row_key`` and restore the original columns."""
    rejected_keys = broadcast_if_small(materialize(rejected_df.select("row_key")))
    return keyed_df.join(rejected_keys, "row_key", "left_anti").select("row.*")
