"""Tune a model's hyperparameters by backtesting on earlier weeks of the funnel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfpulse.functions.sums import coalesce_zero
from shelfpulse.operators.funnel import listing_traffic

Settings = Mapping[str, float]


def listing_week_window() -> WindowSpec:
    """Return a window over :func:`listing_weeks`, partitioned by listing and ordered oldest first."""
    return Window.partitionBy("listing_id").orderBy("week")


def listing_weeks(funnel: DataFrame, last_day: date) -> DataFrame:
    """Aggregate traffic per listing and ``week``: 0 is the week that ends on ``last_day``, -1 the one before.

    All earlier rows are included. Later rows are filtered out at the scan to prevent data leakage.
    """
    history = funnel.filter(F.col("dt") <= last_day)
    return listing_traffic(
        history.withColumn("week", -F.floor(F.datediff(F.lit(last_day), "dt") / 7)),
        ["week"],
    )


def next_week_value(metric_col: str) -> Column:
    """Return the listing's ``metric_col`` for the following week, or 0 if it has no rows that week."""
    return coalesce_zero(
        F.sum(metric_col).over(listing_week_window().rangeBetween(1, 1))
    )


def select_best_settings(
    examples: DataFrame, candidates: Sequence[Settings], loss: Column
) -> Settings:
    """Return the candidate that minimizes total ``loss``, an expression that can use each setting as a column.

    All candidates are scored in one pass. The first one wins ties and is the default if there are no examples.
    """
    trial = F.col("trial")
    setting_cols = {
        name: F.lit([float(candidate[name]) for candidate in candidates])[trial]
        for name in candidates[0]
    }
    trials = examples.withColumn(
        "trial", F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1)))
    )
    best = (
        trials.withColumns(setting_cols)
        .groupBy(trial)
        .agg(F.sum(loss).alias("loss"))
        .orderBy("loss", trial)
        .first()
    )
    return candidates[best.trial if best else 0]


def with_settings(df: DataFrame, settings: Settings) -> DataFrame:
    return df.withColumns(
        {name: F.lit(float(value)) for name, value in settings.items()}
    )
