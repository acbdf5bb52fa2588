"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Unlike Snappy, zstd compresses free text and hex IDs well, and these make up most of the data.
COMPRESSION = "zstd"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Only local sessions fall back to a temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/tillhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)
