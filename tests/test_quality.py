"""Tests for the failure counts and failing rows reported by data quality checks."""

from __future__ import annotations

import re

import pytest

from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import create_df
from tillhouse.quality.checks import (
    Expression,
    NotNull,
    Relationships,
    Unique,
    summarize,
)
from tillhouse.quality.queries import dq_staging_tests

ROWS = [
    (1, "a", 5),
    (2, "a", -5),
    (3, "a", None),
    (4, "b", 5),
    (5, None, 5),
    (6, None, 5),
]


@pytest.mark.parametrize(
    "check, failures, undecided, shown",
    [
        (NotNull("key"), 2, 0, [5, 6]),
        (Unique("key"), 1, 0, [1, 2, 3]),
        (Unique("number"), 0, 0, []),
        (Relationships("key", "parent"), 3, 0, [1, 2, 3]),
        (Expression("amount", "amount > 0"), 1, 1, [2]),
    ],
)
def test_check_reports_failure_count_and_failing_rows(
    spark, check, failures, undecided, shown
):
    tables = {
        "child": create_df(spark, "number int, key string, amount int", ROWS),
        "parent": create_df(spark, "key string", zip(["A", "b", "b", None])),
    }
    status = "fail" if failures else "pass"
    expected = (
        "child",
        check.column,
        check.test,
        len(ROWS),
        failures,
        undecided,
        status,
    )
    assert_rows_equal(summarize("child", [check], tables), [expected])
    assert_rows_equal(
        check.failing_rows(tables["child"], tables), [ROWS[n - 1] for n in shown]
    )


def test_keys_matched_in_small_parent_are_not_shuffled(spark):
    child_df = spark.range(0, 900, 1, 2).selectExpr("md5(string(id)) AS key")
    parent_df = spark.range(2, 900).selectExpr("md5(string(id)) AS key")
    tables = {"child": child_df, "parent": parent_df}
    summary_df = summarize("child", [Relationships("key", "parent")], tables)
    assert summary_df.collect() == [
        ("child", "key", "relationships", 900, 2, 0, "fail")
    ]
    plan = get_physical_plan(summary_df)
    stage_id = re.search(
        r"\((\d+)\) ShuffleQueryStage\nOutput \[3\]: \[subject.*count", plan
    )[1]
    # Expect the two orphan keys, plus one aggregated row per task for its matched keys.
    assert (
        re.search(rf"ShuffleQueryStage \({stage_id}\), .*rowCount=(\d+)", plan)[1]
        == "4"
    )


@pytest.mark.parametrize("orphans, shuffled", [(2, "4"), (500, "900")])
def test_large_parent_is_looked_up_in_chunks(spark, configure, orphans, shuffled):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    child_df = spark.range(0, 900, 1, 2).selectExpr(
        "md5(string(nullif(id, 899))) AS key"
    )
    parent_df = spark.range(2 * orphans, 3000).selectExpr(
        "md5(string(id DIV 2)) AS key"
    )
    check = Relationships("key", "parent", broadcast_bytes=5000)
    summary_df = summarize("child", [check], {"child": child_df, "parent": parent_df})
    assert summary_df.collect() == [
        ("child", "key", "relationships", 900, orphans, 0, "fail")
    ]
    plan = get_physical_plan(summary_df)
    stage_id = re.search(
        r"\((\d+)\) ShuffleQueryStage\nOutput \[3\]: \[subject.*count", plan
    )[1]
    # All keys are shuffled only when the orphan keys are themselves too large to broadcast.
    assert (
        re.search(rf"ShuffleQueryStage \({stage_id}\), .*rowCount=(\d+)", plan)[1]
        == shuffled
    )


def test_checks_on_same_column_do_not_interfere(spark):
    tables = {
        "child": create_df(spark, "number int, key string, amount int", ROWS),
        "parent": create_df(spark, "key string", [("a",)]),
    }
    for other_check, failures in (
        (NotNull("key"), 2),
        (Expression("amount", "key = 'b'"), 3),
    ):
        results = summarize(
            "child", [Relationships("key", "parent"), other_check], tables
        ).collect()
        assert [result.failures for result in results] == [1, failures]


def test_failing_rows_are_queryable_for_each_staging_check(spark, awkward_dir):
    for result in dq_staging_tests(spark, awkward_dir).collect():
        view_df = spark.table(
            f"failing_{result.relation}_{result.column_name}_{result.test}"
        )
        failures_df = (
            view_df.select(result.column_name).distinct()
            if result.test == "unique"
            else view_df
        )
        assert failures_df.count() == result.failures
