"""Seeds: raw tables maintained manually as CSV files and loaded at the start of a build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import from_micros
from tillhouse.schema import SchemaError, to_ddl
from tillhouse.sources.delivery import DATASETS
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.storage.files import Location
from tillhouse.storage.store import Store

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def read_seed(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read a CSV file with a header, in any column order, as the dataset's raw table.

    Seeds are curated, so a malformed line fails the load. Whitespace is preserved. If the raw
    table has a ``loaded_at`` column, it is set to the file's modification time.
    """
    expected_columns = DATASETS[dataset]
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    if sorted(header) != sorted(expected_columns):
        raise SchemaError(
            f"{path} has the columns {header}, declared are {list(expected_columns)}"
        )
    schema = to_ddl({name: expected_columns[name] for name in header})
    df = spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)
    modified_at = from_micros(F.unix_micros("_metadata.file_modification_time"))
    return df.withColumn("loaded_at", modified_at).select(*RAW_TABLES[f"raw_{dataset}"])


def load_seeds(folder: str, store: Store) -> dict[str, str]:
    """Load each ``raw_<dataset>.csv`` in ``folder`` and return the Parquet paths for ``Sources``.

    Unchanged files keep the same Parquet path, so a retry can reuse their downstream outputs.
    """
    files = {
        name: Location(store.spark, f"{folder}/raw_{name}.csv") for name in DATASETS
    }
    seeds = {dataset: file for dataset, file in files.items() if file.exists()}
    if not seeds:
        raise FileNotFoundError(f"{folder} holds no file named raw_<dataset>.csv")
    with store.run("seeds") as txn:
        for dataset, file in seeds.items():
            if txn.progress.get(dataset) != file.signature():
                txn.progress[dataset] = file.signature()
                txn.replace(dataset, read_seed(store.spark, file.uri(), dataset))
    return {f"raw_{dataset}": txn.folders(dataset)[0] for dataset in seeds}
