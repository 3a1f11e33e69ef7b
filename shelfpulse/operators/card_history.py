"""Track product card photo changes across crawls and measure their effect on traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import leading_date
from shelfpulse.functions.rates import safe_divide
from shelfpulse.functions.sums import coalesce_zero, total
from shelfpulse.operators.funnel import listing_traffic
from shelfpulse.operators.joins import lookup_join, prefilter_by_keys, drop_null_keys
from shelfpulse.operators.ordering import number_runs
from shelfpulse.workspace import materialize

VERSION_KEY = ["listing_id", "version_no"]
VERSION_COLUMNS = (
    *VERSION_KEY,
    "photo_count",
    "seen_count",
    "updated_at",
    "valid_from",
    "valid_to",
)


def _card_observations(cards: DataFrame) -> DataFrame:
    """Convert each card to a single-observation version. Materialized because ordering scans the result twice."""
    observations = drop_null_keys(cards, "listing_id").withColumns(
        {"valid_from": F.col("fetched_at"), "seen_count": F.lit(1)}
    )
    return materialize(
        observations.select(
            "listing_id",
            "page_no",
            "pos",
            "photo_count",
            "updated_at",
            "valid_from",
            "seen_count",
        )
    )


def _collapse_runs(observations: DataFrame) -> DataFrame:
    runs = number_runs(
        observations, ["listing_id"], ["page_no", "pos"], "photo_count", "run"
    )
    return (
        runs.groupBy(
            "listing_id", F.col("run").cast("int").alias("version_no"), "photo_count"
        )
        .agg(
            F.sum("seen_count").alias("seen_count"),
            F.min(F.struct("page_no", "pos", "updated_at", "valid_from")).alias(
                "first"
            ),
            F.max("page_no").alias("last_page_no"),
        )
        .select(
            *VERSION_KEY,
            "photo_count",
            "seen_count",
            "first.updated_at",
            "first.valid_from",
            "last_page_no",
        )
    )


def card_versions(cards: DataFrame) -> DataFrame:
    """Return one numbered version per run of a listing's consecutive observations with the same photo count."""
    return materialize(_collapse_runs(_card_observations(cards)))


def listings_with_late_cards(cards: DataFrame, open_versions: DataFrame) -> DataFrame:
    """Find listings with late-arriving ``cards``, whose page precedes the last page in their stored history."""
    first_pages = cards.groupBy("listing_id").agg(F.min("page_no").alias("page_no"))
    return (
        first_pages.join(open_versions, "listing_id")
        .filter("page_no < last_page_no")
        .select("listing_id")
    )


def incremental_versions(cards: DataFrame, open_versions: DataFrame) -> DataFrame:
    """Return the versions to upsert for newer ``cards``, given each listing's latest stored version.

    The stored version is prepended to its listing's new cards as a single pre-aggregated observation.
    """
    observations = _card_observations(cards)
    affected = open_versions.join(
        observations.select("listing_id").distinct(), "listing_id", "left_semi"
    )
    stored = affected.withColumns(
        {"page_no": F.col("last_page_no"), "pos": F.lit(0)}
    ).select(*observations.columns)
    closed_counts = affected.select(
        "listing_id", (F.col("version_no") - 1).alias("closed")
    )
    versions = lookup_join(
        _collapse_runs(observations.unionByName(stored)), closed_counts, "listing_id"
    )
    return materialize(
        versions.withColumn(
            "version_no", F.col("version_no") + coalesce_zero("closed")
        ).drop("closed")
    )


def with_valid_to(versions: DataFrame) -> DataFrame:
    """Set ``valid_to`` to the next version's start. A window would put all versions of a listing in one task."""
    end_times = versions.select(
        "listing_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, VERSION_KEY, "left")


def photo_changes(versions: DataFrame) -> DataFrame:
    """Return the photo count changes that can be dated from a changed ``updated_at``."""
    previous = versions.select(
        "listing_id",
        (F.col("version_no") + 1).alias("version_no"),
        F.col("photo_count").alias("photos_before"),
        F.col("updated_at").alias("updated_before"),
    )
    changes = versions.join(previous, VERSION_KEY).filter(
        F.col("updated_at") != F.col("updated_before")
    )
    dated_changes = changes.select(
        *VERSION_KEY,
        leading_date("updated_at").alias("change_date"),
        "photos_before",
        F.col("photo_count").alias("photos_after"),
    )
    return drop_null_keys(dated_changes, "change_date")


def photo_change_effect(
    changes: DataFrame, funnel: DataFrame, days: int = 7
) -> DataFrame:
    """Compute impressions and CTR over the ``days`` before and after each change, excluding the change date."""
    changes = materialize(changes)
    daily_traffic = listing_traffic(
        prefilter_by_keys(funnel, changes, "listing_id"), ["dt"]
    )
    day_offset = F.datediff("dt", "change_date")
    periods = {"before": day_offset < 0, "after": day_offset > 0}
    joined = lookup_join(
        changes, daily_traffic, "listing_id", where=F.abs(day_offset) <= days
    )
    impressions = {
        name: total("impressions", in_period) for name, in_period in periods.items()
    }
    return joined.groupBy(*changes.columns).agg(
        *(impressions[name].alias(f"impressions_{name}") for name in periods),
        *(
            safe_divide(total("clicks", in_period), impressions[name]).alias(
                f"ctr_{name}"
            )
            for name, in_period in periods.items()
        ),
    )
