"""Weekly report history: verdict transitions and items that stay flagged."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.operators.metrics import weekly_metrics
from shelfpulse.operators.outliers import (
    UNDEFINED,
    VERDICT_INPUTS,
    is_flagged,
    item_verdicts,
)
from shelfpulse.params import ReportParams
from shelfpulse.sources.tables import Tables

ABSENT = "absent"


def report_history(
    tables: Tables,
    params: ReportParams,
    run_dates: Sequence[date],
    in_groups: bool = True,
) -> DataFrame:
    """Return item verdicts for several runs, with benchmarks computed separately for each ``report_date``."""
    metrics = weekly_metrics(tables, params, run_dates).select(
        "report_date", *VERDICT_INPUTS
    )
    return item_verdicts(metrics, params, ["report_date"], in_groups)


def verdict_transitions(
    history: DataFrame, first_report: date, last_report: date
) -> DataFrame:
    """Count the items for each verdict transition between consecutive weekly reports.

    Each row is exploded into two: the ``to_verdict`` of its own week and the ``from_verdict`` of the next week.
    """
    verdict = F.coalesce("verdict", F.lit(UNDEFINED))
    absent = F.lit(ABSENT)
    exploded = history.select(
        "item_id",
        "report_date",
        verdict.alias("verdict"),
        F.explode(F.lit([0, 7])).alias("ahead"),
    )
    transitions = (
        exploded.withColumn("report_date", F.date_add("report_date", F.col("ahead")))
        .filter(
            (F.col("report_date") > first_report)
            & (F.col("report_date") <= last_report)
        )
        .groupBy("report_date", "item_id")
        .agg(
            F.coalesce(
                F.max(F.when(F.col("ahead") > 0, F.col("verdict"))), absent
            ).alias("from_verdict"),
            F.coalesce(
                F.max(F.when(F.col("ahead") == 0, F.col("verdict"))), absent
            ).alias("to_verdict"),
        )
    )
    return transitions.groupBy("report_date", "from_verdict", "to_verdict").agg(
        F.count("*").alias("item_count")
    )


def chronic_outliers(
    history: DataFrame, last_report: date, min_weeks: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_weeks`` consecutive reports in which an item was flagged for review.

    Uses gaps and islands: the report date minus the row number in weeks is constant within a streak. Each
    window partition holds at most one row per report.
    """
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("report_date")
    )
    return (
        history.filter(is_flagged())
        .withColumn("streak", F.date_sub("report_date", row_number * 7))
        .groupBy("item_id", "streak")
        .agg(
            F.min("report_date").alias("first_report"),
            F.max("report_date").alias("last_report"),
            F.count("*").cast("int").alias("weeks"),
            F.sum("impressions").alias("impressions"),
        )
        .filter(F.col("weeks") >= min_weeks)
        .withColumn("ongoing", F.col("last_report") == last_report)
        .drop("streak")
    )
