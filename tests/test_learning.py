"""Test the ML models for accuracy on held-out data and for data leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, run_sql
from tests.support.rows import at
from tillhouse.expected import resolve_sql_dependencies
from tillhouse.functions.clock import timestamp_literal
from tillhouse.learning.forecast import backtest
from tillhouse.learning.queries import (
    customer_segments,
    query_runtime_model,
    store_demand_forecast,
)
from tillhouse.learning.runtimes import predict_runtimes
from tillhouse.plans.live import load_live_relations

FIRST_DAY = date(2025, 6, 3)
JUNE = at("2025-06-01")


@pytest.mark.parametrize(
    "data, limit", [("small_dir", 1.1), ("medium_dir", 1.1), ("large_dir", 0.8)]
)
def test_forecast_error_relative_to_mean_baseline_is_within_limit(
    spark, request, data, limit
):
    rows = store_demand_forecast(spark, request.getfixturevalue(data)).collect()
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert forecast.min() >= 0
    assert ((forecast - actual) ** 2).sum() <= limit * ((baseline - actual) ** 2).sum()


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_forecast_has_actual_and_baseline_orders_for_every_store_and_day(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    reference_sql = """
        WITH placed AS (
            SELECT DISTINCT id, store_id, ordered_at::DATE AS day FROM raw_orders WHERE id NOTNULL)
        SELECT s.id, held_out,
               (SELECT count(*) FROM placed WHERE store_id = s.id AND day = held_out),
               (SELECT count(*) / 28 FROM placed
                WHERE store_id = s.id AND DATE '2025-06-03' - day BETWEEN 1 AND 28)
        FROM (SELECT id, DATE '2025-06-03' + unnest(range(28))::INT AS held_out FROM raw_stores) s
    """
    result_df = store_demand_forecast(spark, data_dir).drop("forecast_orders")
    assert_rows_equal(result_df, run_sql(data_dir, reference_sql))


def test_forecast_does_not_leak_holdout_data(spark, medium_dir):
    mart = load_live_relations(spark, medium_dir)
    orders_df = mart["stg_orders"]
    forecasts = [
        backtest(input_df, mart["stg_locations"], FIRST_DAY, 28).drop("actual_orders")
        for input_df in (orders_df, orders_df.filter(F.col("ordered_at") < FIRST_DAY))
    ]
    assert_rows_equal(*forecasts)


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_four_customer_segments_explain_sufficient_variance(spark, request, data):
    rows = customer_segments(spark, request.getfixturevalue(data)).collect()
    features = np.array(
        [(np.log(r.orders), np.log(r.items_per_order), r.drink_share) for r in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((features - centroids[segments]) ** 2).sum() <= 0.55 * (features**2).sum()
    assert (nearest == segments).mean() >= 0.95


def test_customer_features_include_duplicate_rows(spark, awkward_dir):
    reference_sql = """
        SELECT customer_id, count(DISTINCT order_id), count(*) / count(DISTINCT order_id),
               count(*) FILTER (product_type = 'beverage') / count(*)
        FROM fct_order_items WHERE customer_sk IS NOT NULL GROUP BY ALL"""
    result_df = (
        customer_segments(spark, awkward_dir)
        .filter("segment BETWEEN 0 AND 3")
        .drop("segment")
    )
    assert_rows_equal(
        result_df, run_sql(awkward_dir, resolve_sql_dependencies(reference_sql))
    )


@pytest.mark.parametrize("data", ["medium_dir", "large_dir"])
def test_runtime_model_halves_median_baseline_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    eligible_sql = """
        FROM distinct_statements
        WHERE execution_status = 'SUCCESS' AND warehouse_size IS NOT NULL AND bytes_scanned >= 0
          AND total_elapsed_time >= 0"""
    baseline_sql = (
        f"SELECT median(total_elapsed_time) {eligible_sql} AND start_time < '{JUNE}'"
    )
    holdout_sql = (
        f"SELECT query_id, total_elapsed_time {eligible_sql} AND start_time >= '{JUNE}'"
    )
    [(median,)] = run_sql(data_dir, resolve_sql_dependencies(baseline_sql))

    rows = query_runtime_model(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        run_sql(data_dir, resolve_sql_dependencies(holdout_sql)),
    )
    actual, predicted = np.log1p([row[1:] for row in rows]).T
    assert (
        np.abs(predicted - actual).mean()
        <= 0.5 * np.abs(np.log1p(median) - actual).mean()
    )


def test_runtime_model_ignores_holdout_labels_and_handles_unseen_categories(
    spark, medium_dir
):
    log_df = load_live_relations(spark, medium_dir)["query_history"]

    def predict_with(**holdout_overrides):
        is_holdout = F.col("start_time") >= timestamp_literal(JUNE)
        updates = {
            c: F.when(is_holdout, v).otherwise(F.col(c))
            for c, v in holdout_overrides.items()
        }
        return (
            predict_runtimes(log_df.withColumns(updates), JUNE)
            .drop("actual_ms")
            .collect()
        )

    assert_rows_equal(
        predict_with(total_elapsed_time=1), predict_with(total_elapsed_time=10**9)
    )
    predictions = predict_with(
        warehouse_size="Huge", warehouse_type=None, query_type="UNDROP"
    )
    assert predictions and all(0 <= row.expected_ms < np.inf for row in predictions)
