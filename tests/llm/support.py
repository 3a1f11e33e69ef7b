"""Helpers for building small test corpora. All texts, addresses and pages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key row content origin kept rejected_by n_words fingerprint component_id root spans size target rate copies "
    "weight rank start data ids position host path rule verdict payload original declared language findings count col "
    "is_anchor bits norm tile band score home list probes links n_links digest term uses part item value p q block"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "Two WORDS",
    "a a a a",
    "ÄÖÜ İstanbul STRAẞE naïve \U0001f600 漢字\xa0stay\x85joined",
    "nul\x00inside #tag $5 a|b <i> 50% R&D *",
    "line\nline\n \n \nline\r\nline\n",
]


def generate_text(
    seed: int,
    word_count: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "su", "tar", "vé", "on"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(word_count)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of document IDs and texts, with extra columns to test for name collisions."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def pages(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, f"vec_id long, embedding array<{element_type}>, label int", rows)
    )
