"""Compare sketch-based approximate aggregations with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support.compare import run_sql
from tillhouse.analytics.queries import approx_distinct_customers
from tillhouse.expected import resolve_sql_dependencies
from tillhouse.monitoring.queries import approx_elapsed_percentiles, approx_table_access


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close(
    approx_rows: list[tuple], exact_rows: list[tuple], estimates: int
) -> None:
    """Assert rows match, with a tolerance of max(2, 5%) on the last ``estimates`` columns."""
    exact_counts = {row[:-estimates]: row[-estimates:] for row in exact_rows}
    assert len(approx_rows) == len(exact_counts)
    for row in approx_rows:
        for estimate, count in zip(
            row[-estimates:], exact_counts[row[:-estimates]], strict=True
        ):
            assert abs(estimate - count) <= max(2, 0.05 * count), row


def test_distinct_customers_at_all_grouping_levels(spark, data_dir):
    exact_sql = """
        SELECT store_id, date_trunc('month', ordered_at)::DATE AS month, count(*),
               count(DISTINCT customer)
        FROM raw_orders
        WHERE store_id IS NOT NULL AND customer IS NOT NULL AND ordered_at IS NOT NULL
        GROUP BY CUBE (store_id, month)"""
    rows = approx_distinct_customers(spark, data_dir).collect()
    assert_close([row[1:] for row in rows], run_sql(data_dir, exact_sql), estimates=1)
    for row in rows:
        dimensions = {"store": row.location_id, "month": row.month}
        assert row.level == ("_".join(filter(dimensions.get, dimensions)) or "all")


def test_weekly_table_access(spark, data_dir):
    exact_sql = """
        SELECT full_table_name, date_trunc('week', query_start_time)::DATE, max(query_start_time),
               count(DISTINCT _unique_id), count(DISTINCT user_name)
        FROM monitoring_base_table_access
        GROUP BY ALL"""
    rows = approx_table_access(spark, data_dir).collect()
    assert_close(
        rows, run_sql(data_dir, resolve_sql_dependencies(exact_sql)), estimates=2
    )


def test_elapsed_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT warehouse_id, date_trunc('month', start_time)::DATE, list(total_elapsed_time)
        FROM distinct_statements
        GROUP BY ALL"""
    groups = {
        row[:2]: sorted(row[2])
        for row in run_sql(data_dir, resolve_sql_dependencies(exact_sql))
    }
    rows = approx_elapsed_percentiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        times = groups[row[:2]]
        assert (row.statements, row.max_ms) == (len(times), times[-1])
        tolerance = 0.005 * len(times) + 1
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = bisect_left(times, value) + 1
            max_rank = bisect_right(times, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * len(times) <= max_rank + tolerance
