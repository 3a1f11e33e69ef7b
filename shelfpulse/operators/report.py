"""The weekly report schema, and the summaries and lists derived from the report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import parse_display_date
from shelfpulse.functions.rates import LOW, pooled_rates, safe_divide
from shelfpulse.functions.sums import totals
from shelfpulse.operators.funnel import COUNTERS
from shelfpulse.operators.managers import UNASSIGNED
from shelfpulse.operators.ordering import number_rows
from shelfpulse.operators.outliers import RATES, UNDEFINED, is_eligible, is_flagged
from shelfpulse.sources.frames import conform_to_schema
from shelfpulse.sources.schemas import DOUBLE, INT, LONG, TEXT, columns

REPORT_SCHEMA = columns(
    item_id=TEXT,
    listing_id=LONG,
    business_group=TEXT,
    department=TEXT,
    product_group=TEXT,
    season=TEXT,
    brand=TEXT,
    group_owner=TEXT,
    manager=TEXT,
    collection=TEXT,
    impressions=LONG,
    clicks=LONG,
    orders=LONG,
    ctr=DOUBLE,
    cr=DOUBLE,
    stock_qty=LONG,
    size_coverage=DOUBLE,
    eligible=INT,
    verdict=TEXT,
    ctr_band=TEXT,
    cr_band=TEXT,
    group_verdict=TEXT,
    group_ctr_band=TEXT,
    group_cr_band=TEXT,
    extra_photos=INT,
    card_created=TEXT,
)
HIERARCHY = ("business_group", "department", "product_group")
NEW_CARD_DAYS, RECENT_CARD_DAYS = 30, 180


def select_report_columns(items: DataFrame) -> DataFrame:
    """Select the report columns from classified items with manager and card data. Raise if a column is missing."""
    coverage = (F.col("coverage_pct") / 100).cast("double")
    return conform_to_schema(
        items.withColumn("size_coverage", coverage), REPORT_SCHEMA, "the report"
    )


def _impressions_desc_order() -> list[Column]:
    return [F.desc("impressions"), F.asc("item_id")]


def order_by_impressions(items: DataFrame) -> DataFrame:
    return items.orderBy(*_impressions_desc_order())


def top_items(items: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` items by impressions, with ``rank_no``. Each task emits only its local top ``k``."""
    entry = F.struct(
        -F.col("impressions"), "item_id", F.struct(*items.columns).alias("item")
    )
    top_k = (
        order_by_impressions(items)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    ranked = top_k.select(F.posexplode("entries").alias("pos", "entry"))
    return ranked.select((F.col("pos") + 1).alias("rank_no"), "entry.item.*")


def status_counts(df: DataFrame, status_col: str) -> DataFrame:
    """Count the rows for each value of ``status_col``."""
    return df.groupBy(status_col).agg(F.count("*").alias("row_count"))


def report_totals(items: DataFrame) -> DataFrame:
    """Return the report's grand total and a subtotal for each verdict."""
    by_verdict = items.groupBy(
        F.coalesce("verdict", F.lit(UNDEFINED)).alias("scope")
    ).agg(
        F.count("*").alias("item_count"),
        F.count_if(is_eligible()).alias("eligible_count"),
        *totals(*COUNTERS),
    )
    overall = by_verdict.agg(
        F.lit("all").alias("scope"), *totals("item_count", "eligible_count", *COUNTERS)
    )
    return overall.unionByName(by_verdict).withColumns(pooled_rates())


def enrichment_coverage(items: DataFrame) -> DataFrame:
    """Count the rows matched by the manager and card date lookups, as a data quality check."""
    return items.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("manager") != UNASSIGNED).alias("known_managers"),
        F.count_if(F.col("manager") == UNASSIGNED).alias("unknown_managers"),
        F.count_if(F.col("card_created") != "").alias("dated_cards"),
    )


def _item_counts() -> list[Column]:
    return [
        F.count("*").alias("item_count"),
        F.count_if(is_flagged()).alias("review_count"),
    ]


def hierarchy_rollup(items: DataFrame) -> DataFrame:
    """Roll up the report at every ``depth`` of the product hierarchy; depth 0 is the grand total."""
    depth = F.lit(len(HIERARCHY)) - F.bit_count(F.grouping_id())
    rollup = items.rollup(*HIERARCHY).agg(
        depth.alias("depth"), *_item_counts(), *totals(*COUNTERS, "stock_qty")
    )
    selected = rollup.select(
        "depth", *HIERARCHY, "item_count", "review_count", *COUNTERS, "stock_qty"
    )
    return selected.withColumns(pooled_rates())


def with_expected_orders(eligible: DataFrame) -> DataFrame:
    """Add ``expected_orders``: each item's impressions times the pooled order rate of all ``eligible`` items."""
    orders_per_impression = eligible.agg(
        safe_divide(F.sum("orders"), F.sum("impressions"))
    ).scalar()
    return eligible.withColumn(
        "expected_orders", F.col("impressions") * orders_per_impression
    )


def flagged_items(items: DataFrame) -> DataFrame:
    """Return eligible items flagged overall or within their group, with low-rate flags and expected orders."""
    low_rate_flags = {
        f"weak_{rate}": F.col(f"{rate}_band").eqNullSafe(LOW)
        | F.col(f"group_{rate}_band").eqNullSafe(LOW)
        for rate in RATES
    }
    eligible = with_expected_orders(items.filter(is_eligible()))
    return eligible.filter(is_flagged() | is_flagged("group_verdict")).withColumns(
        low_rate_flags
    )


def manager_worklist(flagged: DataFrame) -> DataFrame:
    """Rank each manager's :func:`flagged_items` by impressions. The data may be heavily skewed to 'Unassigned'."""
    detail_cols = [
        "impressions",
        "orders",
        "expected_orders",
        "weak_ctr",
        "weak_cr",
        "extra_photos",
    ]
    ranked = number_rows(
        flagged.select("item_id", "manager", *detail_cols),
        ["manager"],
        _impressions_desc_order(),
        "priority",
    )
    return ranked.select("item_id", "manager", "priority", *detail_cols)


def card_age_days(as_of: date) -> Column:
    """Return the product card's age in days, or null if ``card_created`` is not a valid display date."""
    return F.datediff(F.lit(as_of), parse_display_date(F.col("card_created")))


def rates_by_photos_and_age(items: DataFrame, as_of: date) -> DataFrame:
    """Compute pooled rates and review counts for eligible items, by extra photo count and card age band."""
    age = F.col("age_days")
    age_band = (
        F.when(age < NEW_CARD_DAYS, "new")
        .when(age < RECENT_CARD_DAYS, "recent")
        .when(age.isNotNull(), "old")
    )
    return (
        items.filter(is_eligible())
        .withColumn("age_days", card_age_days(as_of))
        .groupBy("extra_photos", age_band.otherwise("unknown").alias("age_band"))
        .agg(*_item_counts(), *totals(*COUNTERS))
        .withColumns(pooled_rates())
        .drop(*COUNTERS)
    )
