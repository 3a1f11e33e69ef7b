"""Predict the probability that an item is flagged in next week's report."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.sums import coalesce_zero
from shelfpulse.operators.outliers import is_eligible, is_flagged
from shelfpulse.params import ReportParams
from shelfpulse.workspace import materialize

RIDGE = 0.001
# Controls how fast the margin to the review threshold saturates; it is nearly flat beyond a factor of two.
MARGIN_SLOPE = 3.0


class RiskMetrics(NamedTuple):
    item_count: int
    mean_risk: float | None
    flagged_share: float | None
    area_under_roc: float | None


def _threshold_margin(
    events: Column, trials: Column, benchmark_col: str, factor: float
) -> Column:
    """Return the signed margin between a rate and its review threshold, from -1 (below) to 1 (above)."""
    threshold = coalesce_zero(trials * F.col(benchmark_col) * factor)
    return F.tanh(
        MARGIN_SLOPE
        * (
            F.log1p(F.greatest(events, F.lit(0)))
            - F.log1p(F.greatest(threshold, F.lit(0)))
        )
    )


def _build_examples(history: DataFrame, params: ReportParams) -> DataFrame:
    """Build features for eligible items from their reports to date, labelled with the outcome one week later."""
    item_window = Window.partitionBy("item_id").orderBy("day_no")
    cumulative_window = item_window.rowsBetween(Window.unboundedPreceding, 0)
    labelled = history.withColumn("day_no", F.unix_date("report_date")).withColumns(
        {
            **{
                f"all_{name}": F.sum(name).over(cumulative_window)
                for name in ("impressions", "clicks", "orders")
            },
            "flagged_next": F.coalesce(
                F.max(is_flagged()).over(item_window.rangeBetween(7, 7)), F.lit(False)
            ),
        }
    )

    def build_margins(prefix: str) -> list[Column]:
        impressions, clicks, orders = (
            F.col(prefix + name) for name in ("impressions", "clicks", "orders")
        )
        ctr_margin = _threshold_margin(
            clicks, impressions, "ctr_benchmark", params.outlier_factor
        )
        cr_margin = _threshold_margin(
            orders, clicks, "cr_benchmark", params.outlier_factor
        )
        return [ctr_margin, cr_margin, F.least(ctr_margin, cr_margin)]

    # An item that becomes ineligible is not flagged, so proximity to the eligibility thresholds is also a feature.
    stock = F.greatest("stock_qty", F.lit(1))
    sell_through = F.least(F.greatest("orders", F.lit(0)) / stock, F.lit(2.0))
    impressions = F.greatest("impressions", F.lit(1))
    eligibility_features = [
        params.min_impressions / impressions,
        params.min_stock / stock,
        sell_through,
    ]
    features = F.array(
        is_flagged().cast("double"),
        *build_margins(""),
        *build_margins("all_"),
        *eligibility_features,
    )
    return labelled.filter(is_eligible()).select(
        "report_date",
        "item_id",
        is_flagged().alias("flagged_now"),
        "flagged_next",
        features.alias("features"),
    )


def review_risk(
    history: DataFrame, report_date: date, params: ReportParams
) -> DataFrame:
    """Predict ``risk`` for each item eligible on ``report_date``, using logistic regression fit on earlier weeks.

    Later reports in ``history`` only populate ``flagged_next``; they do not leak into the prediction.
    """
    examples = materialize(
        _build_examples(history, params).filter(F.col("report_date") <= report_date)
    )
    examples = examples.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("flagged_next").cast("double"),
        }
    )
    training = examples.filter(F.col("report_date") < report_date)
    current = examples.filter(F.col("report_date") == report_date)

    training_count, positive_count = training.agg(
        F.count("*"), F.count_if("flagged_next")
    ).first()
    if 0 < positive_count < training_count:
        current = (
            LogisticRegression(regParam=RIDGE, tol=1e-4, family="binomial")
            .fit(training)
            .transform(current)
        )
        risk = F.round(vector_to_array(F.col("probability"))[1], 6)
    else:
        # The classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        risk = F.lit((positive_count + 1) / (training_count + 2))
    return current.select("item_id", "flagged_now", "flagged_next", risk.alias("risk"))


def evaluate_risk_model(predictions: DataFrame) -> RiskMetrics:
    """Evaluate predicted risks against the next report. ROC AUC is None unless both classes are present."""
    labelled = predictions.withColumn("label", F.col("flagged_next").cast("double"))
    count, mean_risk, flagged_share = labelled.agg(
        F.count("*"), F.avg("risk"), F.avg("label")
    ).first()
    has_both_classes = count > 0 and 0 < flagged_share < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        if has_both_classes
        else None
    )
    return RiskMetrics(count, mean_risk, flagged_share, auc)
