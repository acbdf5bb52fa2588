"""Raw table paths, with batch and streaming readers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import to_ddl, require_columns
from tillhouse.session import tune_shuffle_partitions, force_skew_join_optimization
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.storage.files import Location

# Limit micro-batch size so that a crash while processing a backlog loses little work.
MAX_BATCH_BYTES = 200 * 1024**3
# Raw input bytes per task, allowing for growth when rows are decoded and joined to related rows.
PARTITION_BYTES = 2 << 20


class Sources:
    """The raw tables in one folder, each a Parquet file or folder named ``<table>.parquet``.

    ``elsewhere`` overrides the paths of individual tables, such as loaded seeds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        elsewhere: Mapping[str, str] | None = None,
    ):
        force_skew_join_optimization(spark)
        self.spark = spark
        self._paths = {
            name: f"{str(folder).rstrip('/')}/{name}.parquet" for name in RAW_TABLES
        }
        self._paths.update(elsewhere or {})

    def replacing(self, elsewhere: Mapping[str, str]) -> Sources:
        """Return a copy with the given table paths overridden."""
        return Sources(self.spark, "", {**self._paths, **elsewhere})

    def __contains__(self, name: str) -> bool:
        return name in self._paths

    def __getitem__(self, name: str) -> DataFrame:
        df = self.spark.read.schema(to_ddl(RAW_TABLES[name])).parquet(self._paths[name])
        tune_shuffle_partitions(df, PARTITION_BYTES)
        return df

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        path = self._paths[name]
        if not Location(self.spark, path).is_folder():
            # The file source accepts a folder or a glob pattern, but not a single file path.
            parent, _, file_name = path.rpartition("/")
            path = f"{parent}/{{{file_name}}}"
        reader = self.spark.readStream.schema(to_ddl(RAW_TABLES[name]))
        if files_per_batch:
            return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path)

    def verify(self, name: str) -> None:
        """Raise ``SchemaError`` if the files lack a declared column, which would read as null."""
        stored_df = self.spark.read.parquet(self._paths[name])
        require_columns(name, stored_df, RAW_TABLES[name], exact=False)

    def sql_name(self, name: str) -> str:
        """Return the table's SQL identifier for use in a view."""
        return f"parquet.`{Location(self.spark, self._paths[name]).uri()}`"

    def signature(self, name: str) -> str:
        """Return a fingerprint of the table's files for change detection."""
        return Location(self.spark, self._paths[name]).signature()
