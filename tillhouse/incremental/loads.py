"""Incremental ingestion: identify the source rows that earlier runs have not processed.

Progress is tracked per input file, which is either fully read or read up to an arrival-time
watermark. Files can therefore land late or out of order, and a cutoff can be ahead of the data.
Spark prunes fully read files from the listing without opening them.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import timestamp_literal
from tillhouse.operators.frames import Tables
from tillhouse.sources.schemas import ARRIVAL_TIME_COLUMNS, RAW_TABLES
from tillhouse.storage.store import Transaction

_FULLY_READ = "whole"
# Includes size and modification time, so a rewritten file is treated as new.
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"

# Tables without an arrival time column are filtered by event time instead.
_CUTOFF_COLUMNS = {
    **ARRIVAL_TIME_COLUMNS,
    "usage_metering": "start_time",
    "access_history": "query_start_time",
}


def read_arrived_rows(tables: Tables, source: str, until: datetime | None) -> DataFrame:
    """Return the rows of a raw table that arrived before ``until``, or all rows if it is None."""
    return (
        tables[source].filter(_before_cutoff(source, until)).select(*RAW_TABLES[source])
    )


def ingest_new_rows(
    txn: Transaction, tables: Tables, source: str, until: datetime | None
) -> DataFrame:
    """Return unprocessed rows before ``until`` with their ``source_file``, and advance watermarks.

    Rows are returned again if their file is rewritten or the table is not file-based, so jobs must
    be idempotent.
    """
    df = tables[source]
    if not df.inputFiles():
        return read_arrived_rows(tables, source, until).withColumn(
            "source_file", F.lit("")
        )

    files_by_watermark: dict[str, list[int]] = txn.progress.setdefault(
        "files_read", {}
    ).setdefault(source, {})
    is_new = _before_cutoff(source, until)
    for watermark, file_ids in files_by_watermark.items():
        if watermark != _FULLY_READ:
            is_new &= ~(
                _in_files(file_ids)
                & _before_cutoff(source, datetime.fromisoformat(watermark))
            )
    candidates = df.filter(~_in_files(files_by_watermark.get(_FULLY_READ, [])))
    file_stats = candidates.groupBy(F.expr(_FILE_ID)).agg(
        F.bool_and(_before_cutoff(source, until)).alias("is_finished"),
        F.count_if(is_new).alias("new"),
    )

    watermark_by_file = {
        file_id: watermark
        for watermark, file_ids in files_by_watermark.items()
        for file_id in file_ids
    }
    ingested_files = file_stats.filter(F.col("new") > 0).collect()
    watermark_by_file |= {
        file_id: _FULLY_READ if is_finished else until.isoformat()
        for file_id, is_finished, _ in ingested_files
    }
    files_by_watermark.clear()
    for file_id, watermark in watermark_by_file.items():
        files_by_watermark.setdefault(watermark, []).append(file_id)
    txn.progress.setdefault("rows_taken", {})[source] = sum(
        file.new for file in ingested_files
    )
    source_file = F.col("_metadata.file_path").alias("source_file")
    return candidates.filter(is_new).select(*RAW_TABLES[source], source_file)


def get_run_number(txn: Transaction, until: datetime | None) -> int:
    """Return the run number, incrementing it only if rows were ingested or the cutoff advanced.

    Call this after ingesting the run's rows.
    """
    progress = txn.progress
    cutoff = (until or datetime.max).isoformat()
    if cutoff > progress.get("reach", "") or any(
        progress.get("rows_taken", {}).values()
    ):
        progress["runs"] = progress.get("runs", 0) + 1
        progress["reach"] = max(cutoff, progress.get("reach", ""))
    return progress["runs"]


def _before_cutoff(source: str, until: datetime | None) -> Column:
    return (
        F.col(_CUTOFF_COLUMNS[source]) < timestamp_literal(until)
        if until
        else F.lit(True)
    )


def _in_files(file_ids: Iterable[int]) -> Column:
    in_list = ", ".join(f"{file_id}L" for file_id in file_ids)
    return F.expr(f"{_FILE_ID} IN ({in_list})") if in_list else F.lit(False)
