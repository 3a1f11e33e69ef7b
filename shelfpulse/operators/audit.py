"""Audit record of the settings used to build a report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.text import summarize_values
from shelfpulse.params import FACETS, FILTER_NAMES, ReportParams
from shelfpulse.sources.frames import create_local_df
from shelfpulse.sources.schemas import LONG, TEXT, columns

AUDIT_SCHEMA = columns(section=TEXT, key=TEXT, value=TEXT)
SELECTION_SCHEMA = columns(facet=TEXT, value=TEXT, value_no=LONG, value_count=LONG)
MAX_DISPLAYED_VALUES = 30
# Rarely overridden, so recorded only when they differ from their defaults.
OTHER_SETTINGS = (
    "outlier_factor",
    "photo_offset",
    "sizes_need_units",
    "marketplace",
    "entity",
    "item_class",
)


def _build_filter_selections(spark: SparkSession, params: ReportParams) -> DataFrame:
    """Return the filter values in ``params`` as numbered rows. A placeholder row ensures every facet is listed."""
    rows = [(facet, None, 0, 0) for facet in FACETS]
    for name in FILTER_NAMES:
        values = params.filters.get(name, ())
        rows += [
            (name, value, value_no, len(values))
            for value_no, value in enumerate(values, start=1)
        ]
    return create_local_df(spark, rows, SELECTION_SCHEMA)


def build_run_audit(
    spark: SparkSession,
    params: ReportParams,
    generated_at: datetime,
    picked: DataFrame | None = None,
) -> DataFrame:
    """Build ``section``, ``key`` and ``value`` rows for the run's metadata, thresholds and filters.

    ``picked`` holds filters on other facets that are too large to pass as parameters, as facet value rows.
    """
    settings = [
        ("run", "generated_at", f"{generated_at:%Y-%m-%d %H:%M:%S}"),
        ("run", "period", params.period.label),
        ("run", "period_days", str(params.period_days)),
        ("run", "offset_days", str(params.offset_days)),
        ("thresholds", "min_stock", str(params.min_stock)),
        ("thresholds", "min_coverage_pct", str(params.min_coverage_pct)),
        ("thresholds", "min_impressions", str(params.min_impressions)),
    ]
    overridden = [
        name
        for name in OTHER_SETTINGS
        if getattr(params, name) != getattr(ReportParams, name)
    ]
    settings += [("other", name, str(getattr(params, name))) for name in overridden]
    selections = _build_filter_selections(spark, params)
    if picked is not None:
        selections = selections.unionByName(picked.select(*SELECTION_SCHEMA.names))
    display_values = F.sort_array(
        F.collect_list(F.when(F.col("value_no") > 0, F.struct("value_no", "value")))
    )["value"]
    filters = (
        selections.filter(F.col("value_no") <= MAX_DISPLAYED_VALUES)
        .groupBy(F.col("facet").alias("key"))
        .agg(
            summarize_values(
                display_values, F.max("value_count"), MAX_DISPLAYED_VALUES
            ).alias("value")
        )
    )
    return create_local_df(spark, settings, AUDIT_SCHEMA).unionByName(
        filters.withColumn("section", F.lit("filters"))
    )
