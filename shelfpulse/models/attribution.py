"""Attribute a flagged item's order shortfall, relative to its impressions, to likely causes."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.rates import safe_divide, safe_ratio
from shelfpulse.functions.sums import coalesce_zero
from shelfpulse.functions.text import normalize_key
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.outliers import is_eligible, is_flagged
from shelfpulse.operators.report import card_age_days, with_expected_orders
from shelfpulse.workspace import materialize

# Expected sign of each feature's effect on orders; 0 if unconstrained. A coefficient with the opposite
# sign is set to zero, so that a shortfall is never attributed to many photos or a low price.
DIRECTIONS = {"few_photos": 1, "price": -1, "missing_sizes": 1, "card_age": 0}
CAUSES = (*DIRECTIONS, "brand")
UNEXPLAINED = "unexplained"
# Pseudo-count of average items used to shrink each brand's effect toward zero.
BRAND_PRIOR_ITEMS = 5
# A cause must exceed this share of the shortfall to be reported as the main cause.
MIN_MAIN_SHARE = 0.1


def listing_prices(funnel: DataFrame, last_day: date) -> DataFrame:
    """Compute each listing's ``paid_price`` over all days so far, since a flagged one may have no recent orders."""
    paid_orders = funnel.filter(
        (F.col("dt") <= last_day) & (F.col("orders") > 0) & (F.col("order_amount") > 0)
    )
    return paid_orders.groupBy("listing_id").agg(
        safe_divide(F.sum("order_amount").cast("double"), F.sum("orders")).alias(
            "paid_price"
        )
    )


def item_features(
    report: DataFrame, prices: DataFrame, stock: DataFrame, as_of: date
) -> DataFrame:
    """Build one feature per cause for the eligible rows of a report with card data. Unknown features are null."""
    priced_items = lookup_join(
        report.filter(is_eligible()).join(stock.drop("stock_qty"), "item_id", "left"),
        prices,
        "listing_id",
    )
    in_stock_size_share = (
        F.col("coverage_pct").cast("double")
        / 100
        * safe_divide("stocked_sizes", "listed_sizes")
    )
    return priced_items.select(
        "item_id",
        "peer_group",
        "impressions",
        "orders",
        (is_flagged() | is_flagged("group_verdict")).alias("flagged"),
        normalize_key("brand").alias("brand_key"),
        F.log1p("extra_photos").alias("few_photos"),
        F.log("paid_price").alias("price"),
        F.least(in_stock_size_share, F.lit(1.0)).alias("missing_sizes"),
        F.log1p(card_age_days(as_of)).alias("card_age"),
    )


def _center_by_peer_group(features: DataFrame) -> DataFrame:
    """Add ``performance``, the log of orders over expected orders, and center each feature on its peer group mean."""
    actual, expected = (
        F.greatest(name, F.lit(0)) + 0.5 for name in ("orders", "expected_orders")
    )
    scored_items = with_expected_orders(features).withColumn(
        "performance", F.log(actual / expected)
    )
    measures = ["performance", *DIRECTIONS]
    group_means = scored_items.groupBy("peer_group").agg(
        F.struct(*(F.avg(name).alias(name) for name in measures)).alias("typical")
    )
    centered_features = {
        name: coalesce_zero(F.col(name) - F.col("typical")[name]) for name in DIRECTIONS
    }
    centered_performance = F.col("performance") - F.col("typical.performance")
    return (
        lookup_join(scored_items, group_means, "peer_group")
        .withColumns({**centered_features, "lead": centered_performance})
        .drop("typical")
    )


def _fit_slopes(centered: DataFrame) -> dict[str, float]:
    """Fit least-squares slopes of centered performance on the features, collecting one row of cross-product sums."""
    cross_products = [
        coalesce_zero(F.sum(F.col(left) * F.col(right)))
        for left in DIRECTIONS
        for right in (*DIRECTIONS, "lead")
    ]
    normal_equations = np.array(centered.agg(*cross_products).first()).reshape(
        len(DIRECTIONS), -1
    )
    slopes = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-9
    )[0]
    return {
        name: float(slope) if slope * DIRECTIONS[name] >= 0 else 0.0
        for name, slope in zip(DIRECTIONS, slopes, strict=True)
    }


def attribute_shortfall(features: DataFrame) -> DataFrame:
    """Allocate each flagged item's order ``shortfall`` across the causes and identify its ``main_cause``.

    Effects are fitted on all eligible items, comparing each with its own peer group; a brand's effect comes from
    the residuals of its other items. Each cause is allocated the part of the shortfall that its effect explains, and
    the rest is unexplained. The results are associations that guide investigation and do not prove causation.
    """
    centered = materialize(_center_by_peer_group(materialize(features)))
    effects = centered.withColumns(
        {name: F.col(name) * slope for name, slope in _fit_slopes(centered).items()}
    )
    effects = effects.withColumn(
        "left_over", F.col("lead") - sum(map(F.col, DIRECTIONS))
    )
    brand_residuals = effects.filter(F.col("brand_key") != "").groupBy("brand_key")
    brand_residuals = brand_residuals.agg(
        F.sum("left_over").alias("brand_sum"), F.count("*").alias("brand_items")
    )
    brand_effect = (F.col("brand_sum") - F.col("left_over")) / (
        F.col("brand_items") - 1 + BRAND_PRIOR_ITEMS
    )

    negative_effects = (
        lookup_join(effects.filter("flagged"), brand_residuals, "brand_key")
        .withColumn("brand", coalesce_zero(brand_effect))
        .withColumns({cause: F.greatest(F.lit(0.0), -F.col(cause)) for cause in CAUSES})
        .withColumn(
            "shortfall",
            F.greatest(F.lit(0.0), F.col("expected_orders") - F.col("orders")),
        )
    )
    orders_per_unit_effect = safe_ratio(
        "shortfall", F.greatest(-F.col("performance"), sum(map(F.col, CAUSES)))
    )
    contributions = negative_effects.withColumns(
        {cause: F.col(cause) * orders_per_unit_effect for cause in CAUSES}
    )
    max_contribution = F.greatest(*CAUSES)
    exceeds_min_share = max_contribution > F.col("shortfall") * MIN_MAIN_SHARE
    main_cause_cases = [
        F.when(exceeds_min_share & (F.col(cause) == max_contribution), cause)
        for cause in CAUSES
    ]
    return contributions.select(
        "item_id", "orders", "expected_orders", "shortfall", *CAUSES
    ).withColumns(
        {
            UNEXPLAINED: F.greatest(
                F.lit(0.0), F.col("shortfall") - sum(map(F.col, CAUSES))
            ),
            "main_cause": F.coalesce(*main_cause_cases, F.lit(UNEXPLAINED)),
        }
    )
