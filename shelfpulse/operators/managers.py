"""The mapping of product groups to managers, read from a manually maintained sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.text import normalize_key, strip_whitespace
from shelfpulse.operators.joins import lookup_join
from shelfpulse.sources.schemas import TEXT, columns
from shelfpulse.sources.sheets import MANAGERS, filter_files_by_kind, scan_lookup

UNASSIGNED = "Unassigned"
MANAGER_SCHEMA = columns(group_key=TEXT, manager=TEXT)

# Accepted headers for the sheet's group and manager columns, in priority order.
GROUP_HEADERS = ("розничная группа", "группа", "retail group")
MANAGER_HEADERS = ("ответственный", "фио", "менеджер", "manager")


def dedupe_lookup(lines: DataFrame) -> DataFrame:
    """Deduplicate by normalized ``key``, keeping the stripped ``value`` of the last line where both are non-empty."""
    non_empty = (
        lines.filter(F.col("value") != "")
        .withColumn("key", normalize_key("key"))
        .filter(F.col("key") != "")
    )
    return non_empty.groupBy("key").agg(
        strip_whitespace(F.max_by("value", "line_no")).alias("value")
    )


def manager_lookup(files: DataFrame) -> DataFrame:
    """Read ``group_key`` and ``manager`` from the latest manager sheet. Return no rows if it is missing or invalid."""
    lines = scan_lookup(
        filter_files_by_kind(files, MANAGERS), GROUP_HEADERS, MANAGER_HEADERS
    )
    return dedupe_lookup(lines).toDF(*MANAGER_SCHEMA.names)


def attach_manager(items: DataFrame, managers: DataFrame) -> DataFrame:
    """Add each item's ``manager`` by product group, ignoring case, surrounding whitespace and Unicode form."""
    groups = (
        items.select("product_group")
        .distinct()
        .withColumn("group_key", normalize_key("product_group"))
    )
    joined = lookup_join(
        items, groups.join(managers, "group_key").drop("group_key"), "product_group"
    )
    return joined.withColumn("manager", F.coalesce("manager", F.lit(UNASSIGNED)))
