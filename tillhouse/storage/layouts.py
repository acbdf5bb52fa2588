"""Parquet storage layouts that keep a run's cost proportional to the data it loads.

Each write creates new folders, and a table is defined by its list of folders. Time-based state
uses Spark partitioning, and keyed state uses bucketing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import first_day
from tillhouse.operators.versions import latest
from tillhouse.schema import Columns, to_ddl, quote_sql_string
from tillhouse.scratch import COMPRESSION
from tillhouse.storage.files import Location

PERIOD, PRESENT = "period_start", "is_present"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STATE_SCHEMA = "tillhouse_state"
_LISTING_LOCK = Lock()


@dataclass(frozen=True)
class Plain:
    """An unpartitioned layout with one folder per write."""

    def write(self, df: DataFrame, folder: str) -> list[str]:
        """Write ``df`` under a new folder and return the folders containing the data."""
        df.write.parquet(folder, compression=COMPRESSION)
        return [folder]

    def read(
        self, spark: SparkSession, columns: Columns, folders: Sequence[str]
    ) -> DataFrame:
        """Read all rows from the given folders."""
        return spark.read.schema(to_ddl(columns)).parquet(*folders)

    def described(self) -> dict:
        """Serialize the layout to a JSON-compatible dict for ``deserialize_layout``."""
        return {"kind": type(self).__name__, **asdict(self)}


@dataclass(frozen=True)
class ByPeriod(Plain):
    """Partitions each write by DAY, WEEK or MONTH of ``column``. Nulls get their own partition."""

    column: str
    grain: str = "DAY"

    def deal(self, df: DataFrame) -> DataFrame:
        """Rebalance by period to limit the file count while splitting oversized partitions."""
        return (
            df.withColumn(PERIOD, self.period()).hint("rebalance", PERIOD).drop(PERIOD)
        )

    def write(self, df: DataFrame, folder: str) -> list[str]:
        return self._write_dealt(self.deal(df), folder)

    def _write_dealt(self, df: DataFrame, folder: str) -> list[str]:
        sorted_df = df.withColumn(PERIOD, self.period()).sortWithinPartitions(
            PERIOD, self.column
        )
        sorted_df.write.partitionBy(PERIOD).parquet(folder, compression=COMPRESSION)
        return _list_partition_folders(df.sparkSession, folder)

    def period(self) -> Column:
        """Return an expression for the start date of each row's period."""
        return first_day(self.column, self.grain)

    def period_of(self, day: date | None) -> date | None:
        """Return the start date of the period containing ``day``."""
        if day is None:
            return None
        return day - timedelta(
            {"DAY": 0, "WEEK": day.weekday(), "MONTH": day.day - 1}[self.grain]
        )

    def period_in(self, folder: str) -> date | None:
        """Parse the period start date from a partition path."""
        partition_value = folder.rpartition("=")[2]
        return (
            None
            if partition_value == _NULL_PARTITION
            else date.fromisoformat(partition_value)
        )


@dataclass(frozen=True)
class DealtByPeriod(ByPeriod):
    """A ``ByPeriod`` for data already repartitioned with ``deal``."""

    def write(self, df: DataFrame, folder: str) -> list[str]:
        return self._write_dealt(df, folder)

    def described(self) -> dict:
        return ByPeriod(self.column, self.grain).described()


@dataclass(frozen=True)
class BucketedByPeriod(ByPeriod):
    """A ``ByPeriod`` bucketed by ``key``, with one file per bucket in each period.

    Rows already joined on the key need no further shuffle to be written or joined on it again.
    """

    key: str = field(kw_only=True)
    buckets: int = field(kw_only=True)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket. Spark skips the shuffle if it is redundant."""
        return df.repartition(self.buckets, self.key)

    def write(self, df: DataFrame, folder: str) -> list[str]:
        """Write bucketed partitions. Calling ``deal`` first is optional but yields fewer files."""
        writer = df.withColumn(PERIOD, self.period()).write.partitionBy(PERIOD)
        writer = writer.bucketBy(self.buckets, self.key).sortBy(self.column, self.key)
        _save_buckets(df.sparkSession, writer, folder)
        return _list_partition_folders(df.sparkSession, folder)

    def table(self, spark: SparkSession, columns: Columns, folder: str) -> DataFrame:
        """Read one write's partitions as a catalog table, which Spark requires for bucketing."""
        name = _state_table_name(
            spark, folder, hashlib.md5(folder.encode()).hexdigest()
        )
        with _LISTING_LOCK:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(columns)}) USING parquet "
                f"PARTITIONED BY ({PERIOD} date) CLUSTERED BY ({self.key}) "
                f"INTO {self.buckets} BUCKETS LOCATION {quote_sql_string(folder)}"
            )
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return spark.table(name)


@dataclass(frozen=True)
class ByKey(Plain):
    """A merge-on-read layout with one row per ``key``, bucketed by the first key column.

    Writes append row versions. The highest by ``ranking`` is current, with ties going to the latest
    write. A key's versions share a bucket, so deduplication and key joins don't shuffle stored rows.
    """

    key: Sequence[str]
    ranking: Sequence[str]
    buckets: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket. Spark skips the shuffle if it is redundant."""
        return df.repartition(self.buckets, self.key[0])

    def write(self, df: DataFrame, folder: str) -> list[str]:
        """Write row versions. A row with ``PRESENT`` set to false is a tombstone for its key."""
        df = df if PRESENT in df.columns else df.withColumn(PRESENT, F.lit(True))
        writer = self.deal(df).write.bucketBy(self.buckets, self.key[0])
        _save_buckets(df.sparkSession, writer, folder)
        return [folder]

    def read(
        self,
        spark: SparkSession,
        columns: Columns,
        folders: Sequence[str],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``keys_df`` on the first key column."""
        versions_df = self._versions(spark, columns, folders)
        if keys_df is not None:
            distinct_keys_df = self.deal(keys_df).distinct().hint("shuffle_hash")
            versions_df = versions_df.join(distinct_keys_df, self.key[0], "left_semi")
        latest_df = latest(versions_df, self.key, [*self.ranking, "write_id"])
        return latest_df.filter(PRESENT).select(*columns)

    def written(self, spark: SparkSession, columns: Columns, folder: str) -> DataFrame:
        """Read the rows added by a single write, excluding tombstones."""
        df = super().read(spark, {**columns, PRESENT: "boolean"}, [folder])
        return df.filter(PRESENT).drop(PRESENT)

    def _versions(
        self, spark: SparkSession, columns: Columns, folders: Sequence[str]
    ) -> DataFrame:
        """Read the folders as partitions of a catalog table, which Spark requires for bucketing."""
        name = _state_table_name(
            spark, folders[0], hashlib.md5(folders[0].encode()).hexdigest()
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(columns)}, {PRESENT} boolean) USING parquet "
            f"PARTITIONED BY (write_id string) CLUSTERED BY ({self.key[0]}) "
            f"INTO {self.buckets} BUCKETS LOCATION {quote_sql_string(folders[0])}"
        )
        write_paths = {
            f"{n:08d}-{path.rpartition('/')[2]}": path for n, path in enumerate(folders)
        }
        partition_specs = (
            f"PARTITION (write_id = '{n}') LOCATION {quote_sql_string(f)}"
            for n, f in write_paths.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_specs)}")
        return spark.table(name).filter(F.col("write_id").isin(*write_paths))


def deserialize_layout(spec: dict) -> Plain:
    """Rebuild a layout from the dict returned by its ``described`` method."""
    layout_classes = (Plain, ByPeriod, BucketedByPeriod, ByKey)
    layout_class = {cls.__name__: cls for cls in layout_classes}[spec["kind"]]
    return layout_class(
        **{name: value for name, value in spec.items() if name != "kind"}
    )


def _list_partition_folders(spark: SparkSession, folder: str) -> list[str]:
    names = Location(spark, folder).names()
    return [f"{folder}/{name}" for name in names if name.startswith(f"{PERIOD}=")]


def _save_buckets(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """Write bucketed files through a temporary external table.

    Spark only supports bucketed writes to tables. Dropping an external table preserves its files.
    """
    name = _state_table_name(spark, folder, uuid.uuid4().hex)
    writer.format("parquet").option("compression", COMPRESSION).saveAsTable(
        name, path=folder
    )
    spark.sql(f"DROP TABLE {name}")


def _state_table_name(spark: SparkSession, folder: str, suffix: str) -> str:
    schema_location = quote_sql_string(f"{folder.rpartition('/')[0]}/{_STATE_SCHEMA}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_STATE_SCHEMA} LOCATION {schema_location}")
    return f"{_STATE_SCHEMA}.buckets_{suffix}"
