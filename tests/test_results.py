"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tests.support.compare import assert_matches_sql
from tillhouse.directory import all_queries
from tillhouse.expected import expected_sql, stated_results

QUERIES_WITH_EXPECTED_SQL = [name for name in all_queries() if name in stated_results()]

# Matches cross joins, Python UDFs and unpartitioned windows.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
    r"|windowspecdefinition\((?:specifiedwindowframe|[^,]* (?:ASC|DESC) )"
)


def find_unscalable_operators(df) -> list[str]:
    return UNSCALABLE_OPERATOR_PATTERN.findall(
        df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case would leave most cores idle.

    Broadcast joins are disabled for the edge-case tables to exercise the plans used at scale.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def check_query(session: SparkSession, data_dir: str, name: str) -> None:
        actual_df = all_queries()[name](session, data_dir)
        assert_matches_sql(actual_df, data_dir, expected_sql(name))
        assert not find_unscalable_operators(actual_df)

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for test in selected_tests:
        dataset, name = test.callspec.params["data"], test.callspec.params["name"]
        job = inheritable_thread_target(spark)(check_query)
        session = no_broadcast_session if dataset == "awkward_dir" else spark
        futures[dataset, name] = pool.submit(
            job, session, request.getfixturevalue(dataset), name
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM range(3), range(3)",
        "SELECT sum(id) OVER () FROM range(3)",
        "SELECT rank() OVER (ORDER BY id) FROM range(3)",
    ],
)
def test_detects_unscalable_operators(spark, statement):
    assert find_unscalable_operators(spark.sql(statement))
