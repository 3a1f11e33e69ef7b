"""Tests for fitted models: invariants on all datasets, accuracy on held-out data, and data leakage."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfpulse import Tables
from shelfpulse.models.attribution import CAUSES, attribute_shortfall
from shelfpulse.models.brand_fit import ctr_group_brand_fit
from shelfpulse.models.conversion import smoothed_conversion
from shelfpulse.models.cost_imputation import impute_costs
from shelfpulse.models.elasticity import price_elasticity
from shelfpulse.models.forecast import orders_forecast
from shelfpulse.models.review_risk import review_risk, evaluate_risk_model
from shelfpulse.models.segments import peer_segments
from shelfpulse.models.trimming import trimmed_benchmarks
from shelfpulse.operators.history import report_history
from shelfpulse.operators.outliers import with_eligibility
from shelfpulse.params import get_weekly_dates
from shelfpulse.plans.common import FIRST_RUN_DATE, PARAMS
from shelfpulse.plans.fitted import queries
from tests.support import (
    assert_same_rows,
    collect_by_key,
    fetch_expected_rows,
    make_df,
    fetch_sql_rows,
)

LAST_KNOWN_DAY = date(2026, 4, 5)
WEEK_BEFORE = date(2026, 4, 6)
DATA_SETS = ("sample_dir", "large_sample_dir", "awkward_dir")


@pytest.fixture(params=DATA_SETS)
def data_dir(request):
    """Return each dataset's directory. Accuracy checks skip the edge-case tables, which are too small and all noise."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fitted(request, spark):
    """Return a result lookup by query and dataset. A query's first use fits all datasets concurrently to save time."""
    data_dirs = [request.getfixturevalue(name) for name in DATA_SETS]

    @cache
    def fit_all_datasets(query):
        with ThreadPoolExecutor() as pool:
            return {
                data_dir: pool.submit(query, spark, data_dir) for data_dir in data_dirs
            }

    return lambda query, data_dir: fit_all_datasets(query)[data_dir].result()


@pytest.fixture
def realistic(data_dir, awkward_dir) -> bool:
    return data_dir != awkward_dir


def table(df, key: str) -> pd.DataFrame:
    return (
        pd.DataFrame(df.collect(), columns=df.columns)
        .set_index(key, verify_integrity=True)
        .sort_index()
    )


def fetch_eligible_items(data_dir: str) -> pd.DataFrame:
    items = pd.DataFrame(fetch_expected_rows(data_dir, "run_verdicts"))
    return (
        items[(items.run == "default") & (items.eligible == 1)]
        .set_index("item_id")
        .sort_index()
    )


def fetch_weekly_totals(data_dir: str, week_start: str) -> pd.DataFrame:
    totals_sql = f"""
        SELECT listing_id, coalesce(sum(clicks), 0) AS clicks, coalesce(sum(orders), 0) AS orders FROM funnel_daily
        WHERE listing_id IS NOT NULL AND dt - DATE '{week_start}' BETWEEN 0 AND 6 GROUP BY listing_id
    """
    return (
        pd.DataFrame(fetch_sql_rows(data_dir, totals_sql))
        .set_index("listing_id")
        .sort_index()
    )


def make_items_df(spark, rows):
    """Build a DataFrame of eligible items from (group, brand, impressions, clicks, orders) tuples."""
    ddl = "item_id int, product_group string, brand string, impressions long, clicks long, orders long"
    items_df = make_df(spark, ddl, [(n, *row) for n, row in enumerate(rows)])
    return with_eligibility(
        items_df.withColumns({"stock_qty": F.lit(50), "coverage_pct": F.lit(100)}),
        PARAMS,
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    score_diffs = scores[labels].to_numpy(float)[:, None] - scores[~labels].to_numpy(
        float
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def test_iterative_trimming_removes_masked_outlier(spark):
    hats = [("hats", "", 2000, clicks, clicks) for clicks in (100, 30, 1, 1)]
    rows = table(
        trimmed_benchmarks(
            make_items_df(spark, [*hats, ("unclicked", "", 2000, 0, 0)]), 0.5
        ),
        "item_id",
    )
    assert rows.removed_round.fillna(0).tolist() == [0, 2, 1, 1, 0]
    assert rows.ctr_benchmark.tolist() == [0.05, 0.05, 0.05, 0.05, 0]


def test_fully_trimmed_group_has_null_benchmarks(spark):
    cancellations_df = make_items_df(spark, [("hats", "", 2000, 100, -4)])
    assert trimmed_benchmarks(cancellations_df, 0.5).collect() == [
        (0, "hats", 1, None, None)
    ]


def assert_margins_fit(fit: pd.DataFrame) -> None:
    assert np.allclose(
        fit.expected_clicks, fit.impressions * fit.group_factor * fit.brand_factor
    )
    for group_col, factor_col in (
        ("peer_group", "group_factor"),
        ("brand", "brand_factor"),
    ):
        groups = fit.groupby(group_col, dropna=False)
        assert (
            np.isfinite(fit[factor_col]).all()
            and (fit[factor_col] >= 0).all()
            and (groups[factor_col].nunique() == 1).all()
        )
        assert groups.expected_clicks.sum().tolist() == pytest.approx(
            groups.clicks.sum().tolist(), rel=0.005, abs=0.5
        )


def test_group_and_brand_factors_reproduce_marginal_totals(fitted, data_dir):
    fit = table(fitted(queries.ctr_group_brand_fit, data_dir), "item_id")
    items = fetch_eligible_items(data_dir)
    assert fit.clicks.to_dict() == items.clicks[items.clicks >= 0].to_dict()
    assert_margins_fit(fit)


def test_factors_converge_on_brand_chain_with_zero_click_cells(spark):
    chain = [
        (f"group {n // 2}", f"brand {(n + 1) // 2}", 5000, 10 * 2 ** (n // 2), 0)
        for n in range(8)
    ]
    edge_cases = [
        ("group 0", None, 5000, 30, 0),
        ("silent", "brand 0", 5000, 0, 0),
        ("group 1", "silent", 5000, 0, 0),
    ]
    assert_margins_fit(
        table(ctr_group_brand_fit(make_items_df(spark, chain + edge_cases)), "item_id")
    )


def test_factors_converge_on_long_chain_requiring_many_iterations(spark):
    chain = [
        (f"group {n // 2}", f"brand {(n + 1) // 2}", 50_000, 1000 if n % 2 else 2000, 0)
        for n in range(16)
    ]
    assert_margins_fit(
        table(ctr_group_brand_fit(make_items_df(spark, chain)), "item_id")
    )


def test_elasticity_is_independent_of_item_price_level(spark):
    series = [
        (item, level * price, 3600 // price**2)
        for item, level in (("a", 1.0), ("b", 500.0))
        for price in (1, 2, 3)
    ]
    series += [("fixed", 9.99, orders) for orders in (1, 5)]
    items_df = make_df(
        spark,
        "item_id string, product_group string",
        [("a", "Hats"), ("b", "HATS"), ("fixed", "Socks")],
    )
    elasticity_df = price_elasticity(
        make_df(spark, "item_id string, price double, orders long", series), items_df
    )
    assert_same_rows(
        elasticity_df.collect(), [("hats", 2, 6, -2.0), ("socks", 1, 2, None)]
    )


def test_smoothed_rates_predict_next_week_better_than_raw_rates(
    fitted, data_dir, realistic
):
    rates = table(fitted(queries.smoothed_conversion, data_dir), "listing_id")
    week = fetch_weekly_totals(data_dir, "2026-03-30").query("clicks > 0")
    [weight], prior = rates.prior_weight.unique(), week.orders.sum() / week.clicks.sum()
    assert weight > 0 and rates[["clicks", "orders"]].equals(week)
    assert np.allclose(rates.prior_cr, prior)
    assert np.allclose(
        rates.smoothed_cr, (week.orders + weight * prior) / (week.clicks + weight)
    )
    if realistic:
        held_out = fetch_weekly_totals(data_dir, "2026-04-06").query("clicks >= 20")
        smoothed_error, baseline_error = (
            (
                held_out.clicks
                * (predicted_cr - held_out.orders / held_out.clicks) ** 2
            ).sum()
            for predicted_cr in (rates.smoothed_cr, week.orders / week.clicks)
        )
        assert smoothed_error < 0.8 * baseline_error


def test_forecast_beats_naive_last_week_baseline(fitted, data_dir, realistic):
    rows = table(fitted(queries.orders_forecast, data_dir), "listing_id")
    assert (
        rows.last_orders.to_dict()
        == fetch_weekly_totals(data_dir, "2026-03-30").orders.to_dict()
    )
    assert (
        rows.actual_orders
        == fetch_weekly_totals(data_dir, "2026-04-06").orders.reindex(
            rows.index, fill_value=0
        )
    ).all()
    assert np.isfinite(rows.forecast).all() and (rows.forecast >= 0).all()
    if realistic:
        assert (rows.forecast - rows.actual_orders).abs().sum() < 0.9 * (
            rows.last_orders - rows.actual_orders
        ).abs().sum()


@pytest.mark.parametrize("model", [orders_forecast, smoothed_conversion])
def test_model_trains_on_full_history(spark, model):
    def predict(*weeks: list[tuple]) -> list:
        rows = [
            (n, LAST_KNOWN_DAY - timedelta(weeks=lag), 0, 100, orders)
            for week in weeks
            for n, lag, orders in week
        ]
        funnel_df = make_df(
            spark,
            "listing_id long, dt date, impressions long, clicks long, orders long",
            rows,
        )
        return sorted(model(funnel_df, LAST_KNOWN_DAY).collect())

    current_rows = [(1, 0, 10), (2, 0, 30)]
    old_rows = [(3, 81, 50), (3, 80, 55), (4, 81, 10), (4, 80, 11)]
    rows_from_1900 = [(5, 6550, 0)]
    assert (
        predict(current_rows)
        != predict(current_rows, old_rows)
        == predict(current_rows, old_rows, rows_from_1900)
    )


@pytest.mark.parametrize("model", [orders_forecast, smoothed_conversion])
def test_future_funnel_rows_do_not_leak_into_predictions(spark, sample_dir, model):
    funnel_df = Tables(spark, sample_dir)["funnel_daily"]
    history_df = funnel_df.where(F.col("dt") <= LAST_KNOWN_DAY)
    assert sorted(model(funnel_df, LAST_KNOWN_DAY).collect()) == sorted(
        model(history_df, LAST_KNOWN_DAY).collect()
    )


def test_risk_scores_predict_next_week_flags(fitted, data_dir, realistic):
    result_df = fitted(queries.review_risk, data_dir)
    risks = table(result_df, "item_id")
    history = pd.DataFrame(fetch_expected_rows(data_dir, "weekly_report_backfill"))
    current_items = history[
        (history.report_date == WEEK_BEFORE) & (history.eligible == 1)
    ].set_index("item_id")
    flagged_next = history[
        (history.report_date == PARAMS.run_date) & (history.verdict == "review")
    ].item_id
    assert risks.flagged_now.to_dict() == (current_items.verdict == "review").to_dict()
    assert (risks.flagged_next == risks.index.isin(flagged_next)).all()
    assert risks.risk.between(0, 1).all()
    auc = area_under_roc(risks.risk, risks.flagged_next)
    assert evaluate_risk_model(result_df).area_under_roc == pytest.approx(
        auc, abs=0.005
    )
    if realistic:
        assert auc >= max(0.75, area_under_roc(risks.flagged_now, risks.flagged_next))
        assert risks.risk.mean() == pytest.approx(risks.flagged_next.mean(), abs=0.05)


def test_future_rows_do_not_leak_into_risk_scores(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    history_dfs = {
        name: tables[name].where(F.col("dt") <= LAST_KNOWN_DAY)
        for name in ("stock_daily", "funnel_daily")
    }
    with_future, without_future = (
        table(
            review_risk(
                report_history(
                    source, PARAMS, get_weekly_dates(FIRST_RUN_DATE, PARAMS.run_date)
                ),
                WEEK_BEFORE,
                PARAMS,
            ),
            "item_id",
        )
        for source in (tables, Tables(spark, sample_dir, **history_dfs))
    )
    assert without_future.risk.to_dict() == pytest.approx(
        with_future.risk.to_dict(), abs=2e-6
    )


def test_estimated_costs_beat_median_markup_baseline(fitted, data_dir, realistic):
    costs = table(fitted(queries.cost_imputation, data_dir), "item_id")
    sales = pd.DataFrame(fetch_expected_rows(data_dir, "ledger_rows")).astype(
        {"retail_price": float}
    )
    sales = (
        sales.query("sign == 1 and qty > 0 and retail_price > 0")
        .groupby("item_id")[["retail_price", "qty"]]
        .sum()
    )
    sales = sales[
        sales.index.isin(
            [
                item["item_id"]
                for item in fetch_expected_rows(data_dir, "item_dimension")
            ]
        )
    ]
    stored_costs = pd.DataFrame(fetch_expected_rows(data_dir, "item_cost")).query(
        "partner == 'alpha' and avg_cost > 0"
    )
    labeled = costs.dropna(subset="known_cost")
    assert costs.avg_price.to_dict() == pytest.approx(
        (sales.retail_price / sales.qty).to_dict()
    )
    assert labeled.known_cost.to_dict() == pytest.approx(
        stored_costs.set_index("item_id").avg_cost.filter(sales.index).to_dict()
    )
    assert np.isfinite(costs.estimated_cost).all() and (costs.estimated_cost > 0).all()
    assert costs.final_cost.equals(costs.known_cost.fillna(costs.estimated_cost))
    if realistic:
        baseline = labeled.avg_price * (labeled.known_cost / labeled.avg_price).median()
        model_error, baseline_error = (
            (estimate / labeled.known_cost - 1).abs().median()
            for estimate in (labeled.estimated_cost, baseline)
        )
        assert model_error < 0.75 * baseline_error


def test_item_cost_does_not_leak_into_its_own_estimate(spark):
    items_df = make_df(
        spark,
        "item_id string, department string, product_group string",
        [(item, None, "Hats") for item in "abc"],
    )
    prices_df = make_df(
        spark, "item_id string, avg_price double", [(item, 100.0) for item in "abc"]
    )

    def estimate_costs(**costs):
        rows = collect_by_key(
            impute_costs(
                items_df,
                prices_df,
                make_df(spark, "item_id string, avg_cost double", costs.items()),
            ),
            "item_id",
        )
        return {item: row.estimated_cost for item, row in rows.items()}

    baseline = estimate_costs(b=40.0)
    assert baseline == {"a": pytest.approx(40), "b": None, "c": pytest.approx(40)}
    assert estimate_costs(a=1e6, b=40.0)["a"] == baseline["a"]


def test_segments_converge_to_compact_clusters(fitted, data_dir, realistic):
    segments = table(fitted(queries.peer_segments, data_dir), "item_id")
    items = fetch_eligible_items(data_dir)
    assert segments.index.equals(items.index) and segments.segment.between(0, 7).all()
    features = items[["ctr", "cr"]].assign(
        shown=np.log(items.impressions), stocked=np.log(items.stock_qty)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    by_segment = features.groupby(segments.segment)
    assert np.allclose(
        segments.distance,
        np.linalg.norm(features - by_segment.transform("mean"), axis=1),
        rtol=0,
        atol=1e-9,
    )
    min_distance = np.linalg.norm(
        features.to_numpy()[:, None] - by_segment.mean().to_numpy(), axis=2
    ).min(axis=1)
    assert (segments.distance <= min_distance + 1e-9).mean() >= 0.95
    if realistic:
        assert (segments.distance**2).sum() <= 0.5 * (features**2).to_numpy().sum()


def test_segments_do_not_depend_on_partitioning(spark, sample_dir, configure):
    expected = sorted(queries.peer_segments(spark, sample_dir).collect())
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted(queries.peer_segments(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_identical_items_share_a_segment(spark, kinds):
    items_df = make_items_df(
        spark, [("hats", "", 3000 + n, 7 + n, 1) for n in range(kinds)] * 3
    )
    segments = table(
        peer_segments(items_df.withColumn("stock_qty", F.col("clicks") + 10)), "item_id"
    )
    assert segments.segment.nunique() == kinds and np.allclose(segments.distance, 0)


def test_attributions_sum_to_shortfall_per_flagged_item(fitted, data_dir):
    causes = table(fitted(queries.outlier_cause_attribution, data_dir), "item_id")
    flagged = pd.DataFrame(fetch_expected_rows(data_dir, "manager_worklist")).set_index(
        "item_id"
    )
    assert causes.shortfall.to_dict() == pytest.approx(
        (flagged.expected_orders - flagged.orders).clip(lower=0).to_dict()
    )
    attributions = causes[[*CAUSES, "unexplained"]]
    assert (attributions >= 0).all(axis=None) and np.allclose(
        attributions.sum(axis=1), causes.shortfall
    )


def test_attribution_recovers_injected_causes(spark):
    defaults = {
        "orders": 100,
        "brand_key": "fine",
        "few_photos": 2.0,
        "price": 5.0,
        "missing_sizes": 1.0,
        "card_age": None,
    }
    overrides = {
        "few_photos": {"orders": 30, "few_photos": 0.0},
        "price": {"orders": 40, "price": 6.0},
        "missing_sizes": {"orders": 20, "missing_sizes": 0.2},
        "brand": {"orders": 35, "brand_key": "weak"},
    }
    true_causes = [*overrides] * 10 + ["none"] * 200
    rows = [
        (
            f"{cause} {n}",
            "hats",
            5000,
            cause in overrides,
            *{**defaults, **overrides.get(cause, {})}.values(),
        )
        for n, cause in enumerate(true_causes)
    ]
    ddl = "item_id string, peer_group string, impressions long, flagged boolean, orders long, brand_key string"
    features_df = make_df(
        spark,
        f"{ddl}, few_photos double, price double, missing_sizes double, card_age double",
        rows,
    )
    causes = attribute_shortfall(features_df).collect()
    assert len(causes) == 40
    assert all(
        row.item_id.startswith(row.main_cause)
        and row[row.main_cause] > row.shortfall / 2
        for row in causes
    )
