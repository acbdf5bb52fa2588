"""Job step helpers for materialising intermediate tables and running library code on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillhouse
from tillhouse.llm.words import slice_by_bytes
from tillhouse.scratch import materialize, new_scratch_path
from tillhouse.session import configured, force_skew_join_optimization
from tillhouse.storage.files import Location

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def materialise(df: DataFrame) -> DataFrame:
    """Write a step's result to shared storage and let Spark clean up that step's shuffle files.

    A job then only needs enough disk for its largest step, and losing an executor requires
    recomputing at most one step.
    """
    force_skew_join_optimization(df.sparkSession)
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and limit the Arrow batch size.

    With Spark's defaults, text batches use hundreds of megabytes of off-heap memory in both the
    executor and its workers. A batch size already set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4m")
    sc = spark.sparkContext
    if sc in _prepared_contexts:
        return
    package_dir = Path(tillhouse.__file__).parent
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, f"{new_scratch_path(spark, 'code')}.zip")
    target.create(buffer.getvalue())
    sc.addPyFile(target.uri())
    _prepared_contexts.add(sc)


def make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``compute`` to texts in slices that fit the CPU cache."""
    prepare_workers(spark)

    def compute_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return F.arrow_udf(compute_in_slices, result_type)
