"""Parsers for text files from the team's shared folder: semicolon-delimited sheets and pasted ID lists."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.text import normalize_key
from shelfpulse.sources import filesystem
from shelfpulse.sources.frames import create_empty_df
from shelfpulse.sources.schemas import LONG, TEXT, columns

log = logging.getLogger(__name__)

MANAGERS = "managers"
CARD_CACHE = "card_cache"
DEPOT_STOCK = "depot_stock"
INBOUND = "inbound"
ID_LIST = "id_list"

SEPARATOR = ";"
LINE_END = r"\r?\n"
CHUNK_LENGTH = 65_536
LOOKUP_SCHEMA = columns(line_no=LONG, key=TEXT, value=TEXT)


def filter_files_by_kind(files: DataFrame, kind: str) -> DataFrame:
    return files.filter(F.col("kind") == kind)


def repartition_text_chunks(
    df: DataFrame, key_cols: Sequence[str], unbroken: str
) -> DataFrame:
    """Split each ``text`` into numbered chunks and repartition them, so large files are processed in parallel.

    The split is lossless. Each chunk extends past ``CHUNK_LENGTH`` as far as the ``unbroken`` regex matches,
    which avoids splitting a line or number across chunks.
    """
    chunks = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{CHUNK_LENGTH}}}+{unbroken}"), 0
    )
    return df.select(
        *key_cols, F.posexplode(chunks).alias("chunk_no", "text")
    ).repartition(*key_cols, "chunk_no")


def _sheet_text() -> Column:
    """Strip leading empty lines from ``text`` so that it starts with the header."""
    return F.expr(r"trim(LEADING '\r\n' FROM text)")


def parse_sheet_lines(files: DataFrame) -> DataFrame:
    """Parse non-empty data lines into ``file_no``, ``dropped_at``, an increasing ``line_no`` and ``fields``."""
    file_cols = ["file_no", "dropped_at"]
    chunks_df = repartition_text_chunks(
        files.withColumn("text", _sheet_text()), file_cols, unbroken=r"[^\n]*+\n?"
    )
    lines_df = chunks_df.select(
        *file_cols,
        "chunk_no",
        F.posexplode(F.split("text", LINE_END)).alias("pos", "line"),
    )
    line_no = F.shiftleft(F.col("chunk_no").cast("bigint"), 32) + F.col("pos")
    return lines_df.filter((line_no > 0) & (F.col("line") != "")).select(
        *file_cols, line_no.alias("line_no"), F.split("line", SEPARATOR).alias("fields")
    )


def sheet_field(position: int) -> Column:
    """Return the field at 1-based ``position`` in a :func:`parse_sheet_lines` row, or '' if it is missing."""
    return F.coalesce(F.get("fields", position - 1), F.lit(""))


def _column_position(aliases: Sequence[str]) -> Column:
    """Return the 1-based header position of the first matching alias, using the rightmost of duplicate headers."""
    reverse_positions = [
        F.nullif(F.array_position(F.reverse("headers"), alias), F.lit(0))
        for alias in aliases
    ]
    return F.array_size("headers") + 1 - F.coalesce(*reverse_positions)


def scan_lookup(
    files: DataFrame, key_aliases: Sequence[str], value_aliases: Sequence[str]
) -> DataFrame:
    """Read ``line_no``, ``key`` and ``value`` from the latest file, resolving columns by header name.

    Aliases are normalized header names in priority order. If the sheet or a column is missing, log a warning and
    return an empty DataFrame.
    """
    header_line = F.get(F.split(_sheet_text(), LINE_END, 2), 0)
    headers = F.transform(F.split(header_line, SEPARATOR), normalize_key)
    layouts_df = files.select("file_no", headers.alias("headers")).select(
        "file_no",
        _column_position(key_aliases).alias("key"),
        _column_position(value_aliases).alias("value"),
    )
    latest_layout = layouts_df.orderBy(F.desc("file_no")).first()
    if latest_layout is None:
        log.warning("The lookup sheet is missing")
    elif latest_layout.key is None or latest_layout.value is None:
        missing_aliases = key_aliases if latest_layout.key is None else value_aliases
        log.warning(
            "Lookup sheet %d has none of the columns %s",
            latest_layout.file_no,
            ", ".join(missing_aliases),
        )
    else:
        return parse_sheet_lines(
            files.filter(F.col("file_no") == latest_layout.file_no)
        ).select(
            "line_no",
            sheet_field(latest_layout.key).alias("key"),
            sheet_field(latest_layout.value).alias("value"),
        )
    return create_empty_df(files.sparkSession, LOOKUP_SCHEMA)


def get_dropped_id_lists(files: DataFrame) -> DataFrame:
    """Return the ID lists from the file drop as ``text``, with ``place`` as the sort key."""
    return filter_files_by_kind(files, ID_LIST).select(
        F.col("file_no").alias("place"), "text"
    )


def scan_id_list(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read file lines as ``text``, with a ``place`` sort key that follows ``paths`` order, then line order.

    Large files are read as parallel splits, so the sort key includes the block offset to preserve line order.
    """
    missing = [path for path in paths if not filesystem.exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"no such input file: {', '.join(missing)}")

    def read_lines(path_index: int, path: str) -> DataFrame:
        sort_key = F.struct(
            F.lit(path_index).alias("path_no"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("line"),
        )
        return spark.read.text(path).select(
            sort_key.alias("place"), F.col("value").alias("text")
        )

    return reduce(
        DataFrame.unionByName,
        (read_lines(path_index, path) for path_index, path in enumerate(paths)),
    )
