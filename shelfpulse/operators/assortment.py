"""Catalog transformations: sellable items and their attributes, owners and sizes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.text import clean_code, group_label, strip_whitespace
from shelfpulse.operators.joins import lookup_join, drop_null_keys
from shelfpulse.operators.ordering import number_rows
from shelfpulse.params import FACETS, FILTER_NAMES, GOODS, MAIN_ENTITY

RAW_ATTRIBUTES = (
    "business_group",
    "department",
    "group_code",
    "group_name",
    "season",
    "brand",
    "buyer",
    "collection",
)


def filter_by_scope(
    df: DataFrame, entity: str, item_class: str | None = None
) -> DataFrame:
    """Filter to one legal entity and, optionally, one item class. Drop null item ids and normalize the rest."""
    scoped = drop_null_keys(df, "item_id").filter(F.col("entity") == entity)
    if item_class is not None:
        scoped = scoped.filter(F.col("item_class") == item_class)
    return scoped.withColumn("item_id", clean_code("item_id"))


def goods(
    assortment: DataFrame, entity: str = MAIN_ENTITY, item_class: str = GOODS
) -> DataFrame:
    """Return the catalog rows of sellable items, with their ``product_group``. An item may have several rows."""
    scoped = filter_by_scope(assortment, entity, item_class)
    return scoped.withColumn("product_group", group_label("group_code", "group_name"))


def _owners_by(owners: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    return owners.groupBy(*keys).agg(F.max("manager_name").alias(output_col))


def attach_group_owner(items: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``group_owner``: the maximum manager name for the item's group code, across all brands."""
    return lookup_join(
        items, _owners_by(owners, ["group_code"], "group_owner"), "group_code"
    )


def filter_by_facets(
    items: DataFrame, filters: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the catalog rows that match all filters. Empty lists and unknown filter names are ignored."""
    for name in FILTER_NAMES:
        if filters.get(name):
            items = items.filter(F.col(name).isin(list(filters[name])))
    return items


def item_attributes(items: DataFrame) -> DataFrame:
    """Deduplicate to one row per item using each facet's maximum, so values may come from different rows."""
    return items.groupBy("item_id").agg(
        *(F.max(facet).alias(facet) for facet in FACETS)
    )


def barcode_sizes(barcodes: DataFrame, entity: str = MAIN_ENTITY) -> DataFrame:
    """Return the distinct (item, size) pairs that have a barcode. A missing size becomes ''."""
    size = F.coalesce(clean_code("size"), F.lit(""))
    return (
        filter_by_scope(barcodes, entity)
        .select("item_id", size.alias("size"))
        .distinct()
    )


def item_variants(items: DataFrame, sizes: DataFrame) -> DataFrame:
    """Expand each item row into one row per size in :func:`barcode_sizes`."""
    return lookup_join(sizes, items, "item_id", "inner")


def catalog_size_count(sizes: DataFrame, one_size_allowance: bool = True) -> DataFrame:
    """Count ``catalog_sizes`` per item. With ``one_size_allowance``, items without sizes count as one size."""
    size_count = F.greatest(
        F.count_if(F.col("size") != ""), F.lit(int(one_size_allowance))
    )
    return sizes.groupBy("item_id").agg(size_count.alias("catalog_sizes"))


def item_dimension(
    items: DataFrame, sizes: DataFrame, one_size_allowance: bool = True
) -> DataFrame:
    """Return one row per item that has a barcode. Both sides are aggregated by item first to avoid join fan-out."""
    return item_attributes(items).join(
        catalog_size_count(sizes, one_size_allowance), "item_id"
    )


def facet_values(items: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Return the selectable values for each filter, numbered in code point order."""
    values = (
        items.unpivot([], list(facets), "facet", "value")
        .select("facet", strip_whitespace("value").alias("value"))
        .filter(F.col("value") != "")
        .distinct()
    )
    return number_rows(values, ["facet"], ["value"], "value_no", count_as="value_count")


def brand_owner(items: DataFrame, owners: DataFrame) -> DataFrame:
    """Compare each item's owner by group and brand (the grain of the owner matrix) with its owner by group alone."""
    join_keys = ["group_code", "brand"]
    item_owners = attach_group_owner(
        items.select("item_id", *join_keys).distinct(), owners
    )
    owners_differ = F.coalesce(
        F.col("brand_owner") != F.col("group_owner"), F.lit(False)
    )
    return lookup_join(
        item_owners, _owners_by(owners, join_keys, "brand_owner"), join_keys
    ).select(
        "item_id",
        *join_keys,
        "brand_owner",
        "group_owner",
        owners_differ.alias("differs"),
    )


def assortment_conflicts(items: DataFrame) -> DataFrame:
    """Find conflicting attribute values across an item's rows, which :func:`item_attributes` resolves silently."""
    duplicate_ids = items.groupBy("item_id").count().filter(F.col("count") > 1)
    duplicates = lookup_join(items, duplicate_ids, "item_id", "left_semi")
    values = drop_null_keys(
        duplicates.unpivot("item_id", list(RAW_ATTRIBUTES), "attribute", "value"),
        "value",
    ).distinct()
    return (
        values.groupBy("item_id", "attribute")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .filter(F.col("value_count") > 1)
    )
