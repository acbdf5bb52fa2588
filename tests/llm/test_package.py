"""Package-level tests for the ``tillhouse.llm`` CLI and import isolation."""

from __future__ import annotations

from pathlib import Path

import tillhouse
from tests.llm.corpus import documents, write_documents
from tests.support.compare import assert_rows_equal
from tillhouse.llm.__main__ import main


def test_cli_runs_query(spark, tmp_path):
    data_dir = write_documents(tmp_path, [(1, "a b c d e f"), (2, "g")], ["b c d e f"])
    main(
        [
            "benchmark_contamination",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_rows_equal(
        result_df.select("doc_id", "contaminated"), [(1, True), (2, False)]
    )


def test_other_modules_do_not_import_llm_package():
    modules = Path(tillhouse.__file__).parent.rglob("*.py")
    assert not [
        m
        for m in modules
        if m.parent.name != "llm" and "tillhouse.llm" in m.read_text()
    ]
