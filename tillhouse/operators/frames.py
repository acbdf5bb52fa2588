"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Tables(Protocol):
    """Protocol for looking up DataFrames by name, e.g. sources, a warehouse, a store or a dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labelled(rows: DataFrame, **labels: str | int) -> DataFrame:
    """Prepend ``labels`` as literal columns."""
    return rows.select(
        *[F.lit(value).alias(name) for name, value in labels.items()], "*"
    )


def prevent_inlining(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into each filter that uses it."""
    return F.explode(F.array(expression))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require Python workers."""
    spark_schema = StructType.fromDDL(schema)
    column_values = {
        name: [row[i] for row in rows] for i, name in enumerate(spark_schema.names)
    }
    return spark.createDataFrame(
        pa.table(column_values, to_arrow_schema(spark_schema)), spark_schema
    )
