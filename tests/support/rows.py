"""Helpers for writing small raw test tables. Rows are dicts; omitted columns default to null."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_small_dataframe
from tillhouse.schema import to_ddl
from tillhouse.sources.schemas import RAW_TABLES

at = datetime.fromisoformat

_OBJECT_FIELDS = ("object_domain", "database_name", "schema_name", "object_name")
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def raw(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the schema of the given raw table."""
    return create_df(
        spark,
        to_ddl(RAW_TABLES[table]),
        [map(row.get, RAW_TABLES[table]) for row in rows],
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Iterable]) -> DataFrame:
    """Create a DataFrame from rows of values given in schema order."""
    return create_small_dataframe(spark, [tuple(row) for row in rows], schema)


def add_file(folder: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Append rows to a raw table as a new Parquet file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(name, _arrow_type(dtype)) for name, dtype in RAW_TABLES[table].items()]
    )
    file_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), file_path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table in RAW_TABLES:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def _arrow_type(dtype: str) -> pa.DataType:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype):
        return pa.decimal128(int(decimal_match[1]), int(decimal_match[2]))
    if dtype.startswith("array"):
        return pa.list_(pa.struct([(name, pa.string()) for name in _OBJECT_FIELDS]))
    return _ARROW_TYPES[dtype]
