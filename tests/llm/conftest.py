"""Fixtures for comparing corpus queries with brute-force results and checking their plans."""

from __future__ import annotations

import re

import pytest

from tests.llm.corpus import edge_case_documents, read_rows, write_documents
from tillhouse.llm import steps


@pytest.fixture(scope="session", params=["sample_and_odd", "empty"])
def corpus_dir(request, tmp_path_factory, small_dir) -> str:
    rows = (
        [] if request.param == "empty" else read_rows(small_dir) + edge_case_documents()
    )
    items = [text for (text,) in read_rows(small_dir, "benchmark", "text")]
    return write_documents(tmp_path_factory.mktemp("corpus"), rows, items)


@pytest.fixture
def built_ins_only(spark, monkeypatch) -> None:
    """Fail the test if a materialised or collected plan has a Python UDF or a join with no key."""

    def with_plan_check(action):
        def wrapper(df):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
            return action(df)

        return wrapper

    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(steps, "materialize", with_plan_check(steps.materialize))
    monkeypatch.setattr(
        dataframe_cls, "collect", with_plan_check(dataframe_cls.collect)
    )
