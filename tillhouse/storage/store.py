"""Parquet tables with atomic multi-table commits.

Plain Parquet has no atomic overwrite, so a run only writes new folders and commits by appending a
journal entry that records each table's folders and the job's progress. Uncommitted writes are
never visible, and earlier versions remain readable until they expire.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.versions import latest
from tillhouse.schema import Columns, require_columns
from tillhouse.scratch import new_scratch_path
from tillhouse.session import estimate_partition_count
from tillhouse.storage.files import Journal, Location
from tillhouse.storage.layouts import (
    PRESENT,
    ByKey,
    ByPeriod,
    Plain,
    deserialize_layout,
)

Days = Iterable[date | None]

# Target input bytes per bucket for a new table, since a single task sorts each bucket.
BUCKET_BYTES = 4 << 20


class MissingTableError(LookupError):
    """Raised when a requested table does not exist."""


class Snapshot:
    """A store's tables and job progress as of one committed version."""

    def __init__(self, spark: SparkSession, root: str, entry: dict):
        self.spark = spark
        self.progress: dict = entry.get("progress", {})
        self._root = root
        self._tables: dict = entry.get("tables", {})

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(
                f"{self._root} has no table {name}, only {sorted(self)}"
            )
        return self.layout(name).read(
            self.spark, self.columns(name), self.folders(name)
        )

    def get(self, name: str, like: DataFrame) -> DataFrame:
        """Return the table, or an empty DataFrame with the schema of ``like`` if it is missing."""
        return self[name] if name in self else like.limit(0)

    def matching(
        self, name: str, keys_df: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows of an upserted table that match ``keys_df`` on the first key column.

        Only the keys are shuffled. A missing table reads as empty, with the schema of ``like``.
        """
        if name not in self:
            return like.limit(0)
        layout = self.layout(name)
        lookup_keys_df = keys_df.select(layout.key[0]).dropna()
        return layout.read(
            self.spark, self.columns(name), self.folders(name), lookup_keys_df
        )

    def during(self, name: str, days: Days, like: DataFrame | None = None) -> DataFrame:
        """Read the partitions containing ``days``, pruning all others."""
        if name not in self:
            return like.limit(0)
        return self.layout(name).read(
            self.spark, self.columns(name), self._holding(name, days)
        )

    def periods(self, name: str) -> list[date]:
        """Return the sorted start dates of the table's non-empty periods."""
        folders = self.folders(name) if name in self else []
        return sorted(
            {self.layout(name).period_in(folder) for folder in folders} - {None}
        )

    def columns(self, name: str) -> Columns:
        return self._tables[name]["columns"]

    def layout(self, name: str) -> Plain:
        return deserialize_layout(self._tables[name]["layout"])

    def folders(self, name: str) -> list[str]:
        """Return the table's data folders, oldest first."""
        return [f"{self._root}/{folder}" for folder in self._tables[name]["folders"]]

    def sql(self, name: str) -> str:
        """Build a SELECT of this table version for a view. Upserted tables are not supported."""
        if folders := self._tables[name]["folders"]:
            return f"SELECT * FROM parquet.`{self._root}/{{{','.join(folders)}}}`"
        null_columns = (
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in self.columns(name).items()
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"

    def _holding(self, name: str, days: Days) -> list[str]:
        layout = self.layout(name)
        periods = set(map(layout.period_of, days))
        return [
            folder
            for folder in self.folders(name)
            if layout.period_in(folder) in periods
        ]


class Transaction(Snapshot):
    """An in-progress run. It reads its own writes, which others see only after it commits.

    Each write returns its rows read back from storage, so later steps don't recompute them.
    ``before`` is the snapshot at the start of the run, and ``written`` lists the folders it created.
    """

    def __init__(self, spark: SparkSession, root: str, entry: dict):
        super().__init__(spark, root, entry)
        self.before = Snapshot(spark, root, {"tables": dict(self._tables)})
        self.written: list[str] = []

    def replace(self, name: str, df: DataFrame, layout: Plain = Plain()) -> DataFrame:
        """Overwrite the entire table with ``df``."""
        return layout.read(
            self.spark, dict(df.dtypes), self._write(name, df, layout, [])
        )

    def append(self, name: str, df: DataFrame, layout: Plain = Plain()) -> DataFrame:
        """Append ``df`` to the table."""
        new_folders = self._write(name, df, layout, self._continued(name, df, layout))
        return layout.read(self.spark, self.columns(name), new_folders)

    def overwrite(
        self, name: str, df: DataFrame, layout: ByPeriod, days: Days
    ) -> DataFrame:
        """Overwrite the partitions containing ``days`` with ``df``."""
        folders = self._continued(name, df, layout)
        replaced_folders = set(self._holding(name, days)) if folders else set()
        new_folders = self._write(
            name, df, layout, [f for f in folders if f not in replaced_folders]
        )
        return layout.read(self.spark, self.columns(name), new_folders)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        ranking: Sequence[str] = (),
        remove: DataFrame | None = None,
        buckets: int | None = None,
    ) -> DataFrame:
        """Upsert ``df``, which must be unique on ``key_columns``, without reading existing rows.

        A new row replaces the existing row for its key unless that row is higher by ``ranking``.
        In a table with no ranking, keys in ``remove`` are deleted unless they also appear in ``df``.
        Input already partitioned to match the table's ``buckets`` is not shuffled again.
        """
        layout = ByKey(
            list(key_columns), list(ranking), buckets or self.buckets(name, df)
        )
        folders = self._continued(name, df, layout)
        if folders and remove is not None:
            tombstones_df = remove.select(*key_columns, F.lit(False).alias(PRESENT))
            # Spark only recognizes a union's partitioning if the shuffled input comes first.
            partitioned_dfs = map(
                layout.deal, [tombstones_df, df.withColumn(PRESENT, F.lit(True))]
            )
            df = latest(union_by_name(partitioned_dfs), key_columns, [PRESENT]).select(
                *df.columns, PRESENT
            )
        (new_folder,) = self._write(name, df, layout, folders)
        return layout.written(self.spark, self.columns(name), new_folder)

    def compact(self, name: str) -> None:
        """Compact the table into a single write, dropping superseded rows and resizing buckets."""
        layout = self.layout(name)
        if isinstance(layout, ByKey):
            versions_df = Plain().read(
                self.spark, self.columns(name), self.folders(name)
            )
            layout = ByKey(
                layout.key,
                layout.ranking,
                estimate_partition_count(versions_df, BUCKET_BYTES),
            )
        self._write(name, self[name], layout, [])

    def entry(self) -> dict:
        return {"progress": self.progress, "tables": self._tables}

    def buckets(self, name: str, source: DataFrame) -> int:
        """Return an upserted table's bucket count, estimated from ``source`` if the table is new.

        A new table may derive from others in the store, so it gets at least their highest count.
        """
        if name in self:
            return self.layout(name).buckets
        layouts = [self.layout(table_name) for table_name in self._tables.copy()]
        bucket_counts = [
            layout.buckets for layout in layouts if isinstance(layout, ByKey)
        ]
        return max([estimate_partition_count(source, BUCKET_BYTES), *bucket_counts])

    def _continued(self, name: str, df: DataFrame, layout: Plain) -> list[str]:
        """Validate the schema and layout against the table, and return its existing folders."""
        if name not in self:
            return []
        require_columns(name, df, self.columns(name))
        if layout != self.layout(name):
            raise ValueError(
                f"{name} is stored as {self.layout(name)}, not as {layout}"
            )
        return self.folders(name)

    def _write(
        self, name: str, df: DataFrame, layout: Plain, retained_folders: list[str]
    ) -> list[str]:
        new_folders = layout.write(df, f"{self._root}/{name}/{uuid.uuid4().hex}")
        self.written.extend(new_folders)
        columns = self.columns(name) if retained_folders else dict(df.dtypes)
        folders = [
            folder.removeprefix(f"{self._root}/")
            for folder in retained_folders + new_folders
        ]
        self._tables[name] = {
            "columns": columns,
            "layout": layout.described(),
            "folders": folders,
        }
        return new_folders


class Store:
    """A job's tables and progress under one root folder. Only one run may write at a time.

    Each committed run creates a version, numbered from 1. ``own_folders`` lists the folders
    written through this instance.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).uri()
        self.journal = Journal(spark, f"{self.root}/journal")
        self.expiries = Journal(spark, f"{self.root}/expiries")
        self.own_folders: list[str] = []

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Store:
        """Create an empty store in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, purpose))

    def __getitem__(self, name: str) -> DataFrame:
        return self.current()[name]

    def current(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self.journal.latest())

    def version(self, number: int) -> Snapshot:
        """Return the snapshot at a given version. Raise ``MissingTableError`` if it has expired."""
        if number <= self.expiries.latest().get("through", 0):
            raise MissingTableError(f"version {number} of {self.root} has expired")
        return Snapshot(self.spark, self.root, self.journal.read(number))

    @contextmanager
    def run(
        self,
        job_name: str | None = None,
        from_scratch: bool = False,
        now: datetime | None = None,
    ) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or commits nothing if it raises.

        The first ``job_name`` to run owns the store, so other jobs cannot reuse its progress.
        With ``from_scratch``, the run ignores existing tables and progress. ``now`` sets the
        version's timestamp and defaults to the commit time.
        """
        base_version = self.journal.last_number()
        txn = Transaction(
            self.spark,
            self.root,
            {} if from_scratch else self.journal.read(base_version),
        )
        if job_name and txn.progress.setdefault("job", job_name) != job_name:
            raise ValueError(
                f"{self.root} is the store of {txn.progress['job']}, not of {job_name}"
            )
        yield txn
        committed_at = (now or datetime.now(UTC)).isoformat()
        self.journal.append(
            {"made_at": committed_at, **txn.entry()}, after=base_version
        )
        self.own_folders += txn.written
