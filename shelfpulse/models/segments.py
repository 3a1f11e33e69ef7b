"""Cluster items into peer segments by behaviour instead of by catalog group."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfpulse.workspace import materialize

FEATURES = ("ctr", "cr", "log_impressions", "log_stock")
ITEMS_PER_PARTITION = 100_000
MIN_PARTITIONS = 8


def _deterministic_mean(value: Column) -> Column:
    """Compute the mean from a decimal sum, which, unlike a sum of doubles, is independent of row order."""
    return F.try_divide(
        F.sum(value.cast("decimal(38,15)")).cast("double"), F.count(value)
    )


def _feature_stats(name: str) -> Column:
    value = F.col(name)
    has_variance = F.min(value) < F.max(value)
    return F.struct(
        has_variance.alias("varies"),
        _deterministic_mean(value).alias("mean"),
        _deterministic_mean(value * value).alias("square"),
    )


def _stddev(summary: Row) -> float:
    return (
        math.sqrt(max(summary.square - summary.mean**2, 0.0)) if summary.varies else 0.0
    )


def _standardise(name: str, summary: Row) -> Column:
    return (
        (F.col(name) - summary.mean) / _stddev(summary)
        if _stddev(summary)
        else F.lit(0.0)
    )


def peer_segments(
    eligible: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each item a k-means ``segment`` by rates, traffic and stock, with its ``distance`` to the centroid.

    K-means initialisation samples rows by position, so the rows are first partitioned and sorted by item id.
    This makes the segments reproducible across runs and Spark clusters.
    """
    log_features = {
        "log_impressions": F.log(F.greatest("impressions", F.lit(1))),
        "log_stock": F.log(F.greatest("stock_qty", F.lit(1))),
    }
    items = materialize(eligible.withColumns(log_features).select("item_id", *FEATURES))
    item_count, *summaries = items.agg(
        F.count("*"), *map(_feature_stats, FEATURES)
    ).first()
    points = items.withColumns(
        dict(zip(FEATURES, map(_standardise, FEATURES, summaries), strict=True))
    )
    if not any(map(_stddev, summaries)):
        return points.select(
            "item_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )

    num_partitions = max(MIN_PARTITIONS, math.ceil(item_count / ITEMS_PER_PARTITION))
    points = materialize(
        points.repartition(num_partitions, "item_id").sortWithinPartitions("item_id")
    )
    points = points.withColumn("features", array_to_vector(F.array(*FEATURES)))
    # Spark's block solver fails if there are fewer distinct items than segments.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        tol=0.01,
        maxIter=100,
        solver="row",
        predictionCol="segment",
    )
    clustered = k_means.fit(points).transform(points)

    # One row per segment, so small enough to broadcast.
    centroids = clustered.groupBy("segment").agg(
        *(_deterministic_mean(F.col(name)).alias(f"mean_{name}") for name in FEATURES)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in FEATURES)
    )
    return clustered.join(F.broadcast(centroids), "segment").select(
        "item_id", "segment", distance.alias("distance")
    )
