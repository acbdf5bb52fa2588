"""Tests for store atomicity, reads after writes, and version expiry."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import create_df
from tillhouse.schema import SchemaError
from tillhouse.scratch import materialize, get_checkpoint_folder
from tillhouse.storage.files import ConcurrentWriteError, Journal, Location
from tillhouse.storage.layouts import ByPeriod
from tillhouse.storage.store import MissingTableError, Store

SCHEMA = "key string, value int"
DATED_SCHEMA = "day date, value int"
MAY, JUNE = date(2024, 5, 7), date(2024, 6, 30)


def test_failed_run_rolls_back_tables_and_progress(spark, store):
    with store.run() as run:
        run.upsert("kept", create_df(spark, SCHEMA, [("a", 1)]), ["key"])
        run.progress["mark"] = 1
    with pytest.raises(InterruptedError), store.run() as run:
        run.upsert("kept", create_df(spark, SCHEMA, [("a", 2)]), ["key"])
        run.replace("new", run["kept"])
        run.progress["mark"] = 2
        assert_rows_equal(store["kept"], [("a", 1)])
        raise InterruptedError

    reopened = Store(spark, store.root).current()
    assert_rows_equal(reopened["kept"], [("a", 1)])
    assert reopened.progress == {"mark": 1}
    with pytest.raises(MissingTableError):
        reopened["new"]


def test_second_commit_of_concurrent_runs_is_rejected(spark, store):
    with pytest.raises(ConcurrentWriteError), store.run() as slow_run:
        with Store(spark, store.root).run() as quick_run:
            quick_run.progress["by"] = "quick"
        slow_run.progress["by"] = "slow"
    assert store.current().progress == {"by": "quick"}


def test_upsert_replaces_row_only_with_equal_or_higher_rank(spark, store):
    for rows in ([("a", 5), ("b", 2)], [("a", 4), ("b", 3), ("c", None)]):
        with store.run() as run:
            run.upsert(
                "table", create_df(spark, SCHEMA, rows), ["key"], ranking=["value"]
            )
    assert_rows_equal(store["table"], [("a", 5), ("b", 3), ("c", None)])


def test_random_upserts_and_deletes_round_trip_across_versions_and_compaction(
    spark, store
):
    rng, keys = Random(1), [None, "", *"abcdef"]
    states = [{}]
    for step in range(7):
        upserts, deletes = dict.fromkeys(rng.sample(keys, 3), step), rng.sample(
            keys, step % 3
        )
        states.append(
            {k: v for k, v in states[-1].items() if k not in deletes} | upserts
        )
        with store.run() as run:
            deletes_df = create_df(spark, "key string", zip(deletes))
            written_df = run.upsert(
                "table",
                create_df(spark, SCHEMA, upserts.items()),
                ["key"],
                remove=deletes_df,
            )
        assert_rows_equal(written_df, upserts.items())
    for version, state in enumerate(states[1:], start=1):
        assert_rows_equal(store.version(version)["table"], state.items())

    matched_df = store.current().matching(
        "table", create_df(spark, "key string", zip("aabcd"))
    )
    assert_rows_equal(
        matched_df, [row for row in states[-1].items() if row[0] in list("abcd")]
    )
    with store.run() as run:
        run.compact("table")
    compacted_df = spark.read.parquet(*run.folders("table"))
    assert_rows_equal(compacted_df.select("key", "value"), states[-1].items())


def test_new_table_bucket_count_scales_with_input_size(spark, store, monkeypatch):
    monkeypatch.setattr("tillhouse.storage.store.BUCKET_BYTES", 400)
    with store.run() as run:
        run.upsert("large", spark.range(1000), ["id"])
        run.upsert("derived", run["large"].filter("id < 3"), ["id"])
    assert run.layout("large").buckets == run.layout("derived").buckets == 20
    assert_rows_equal(store["derived"], [(0,), (1,), (2,)])


def test_only_requested_partitions_are_read_or_overwritten(spark, store):
    by_month = ByPeriod("day", "MONTH")
    with store.run() as run:
        run.append(
            "table",
            create_df(spark, DATED_SCHEMA, [(MAY, 1), (JUNE, 2), (None, 3)]),
            by_month,
        )
        run.append("table", create_df(spark, DATED_SCHEMA, [(MAY, 4)]), by_month)
    may_df = run.during("table", [date(2024, 5, 31)])
    assert_rows_equal(may_df, [(MAY, 1), (MAY, 4)])
    assert all("2024-05-01" in file for file in may_df.inputFiles())

    june_files = run.during("table", [JUNE]).inputFiles()
    with store.run() as run:
        run.overwrite(
            "table", create_df(spark, DATED_SCHEMA, [(None, 5)]), by_month, [MAY, None]
        )
    assert_rows_equal(store["table"], [(JUNE, 2), (None, 5)])
    assert_rows_equal(spark.sql(run.sql("table")), store["table"])
    assert run.during("table", [JUNE]).inputFiles() == june_files


def test_upsert_rejects_schema_or_layout_mismatch(spark, store):
    df = create_df(spark, SCHEMA, [("a", 1)])
    with store.run() as run:
        run.upsert("table", df, ["key"])
        with pytest.raises(SchemaError, match="value is missing"):
            run.upsert("table", df.drop("value"), ["key"])
        with pytest.raises(ValueError, match="is stored as"):
            run.upsert("table", df, ["value"])


def test_signature_detects_same_size_rewrite_of_nested_file(spark, tmp_path):
    file = tmp_path / "day=1" / "part"
    file.parent.mkdir()
    file.write_text("old")
    os.utime(file, (0, 0))
    original_signature = Location(spark, str(tmp_path)).signature()
    assert Location(spark, str(tmp_path)).signature() == original_signature
    file.write_text("new")
    assert Location(spark, str(tmp_path)).signature() != original_signature


def test_store_rejects_run_from_different_job(store):
    with store.run("orders"):
        pass
    with pytest.raises(ValueError, match="is the store of orders"), store.run(
        "fct_orders"
    ):
        pass


def test_reopened_journal_returns_latest_entry(spark, tmp_path):
    for number in range(20):
        journal = Journal(spark, str(tmp_path))
        assert journal.latest() == ({"number": number} if number else {})
        journal.append({"number": number + 1})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
