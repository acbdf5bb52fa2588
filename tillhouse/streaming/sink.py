"""Streaming sink that writes each micro-batch to a store exactly once.

Order corrections arrive months late and statements are logged weeks late, and neither may be
dropped. A watermark would drop this late data, but without one Spark's state stores grow unbounded
and send each hot key to a single task. The jobs therefore keep their state in the store's Parquet
tables, and each batch reads only the state it can affect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.operators.frames import create_small_dataframe
from tillhouse.storage.store import Transaction, Store

_NO_BATCH = -1


def run_stream_to_store(
    stream: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> None:
    """Apply each micro-batch to the store, resuming from the job's checkpoint.

    Returns after processing all available data, creating the tables even if there was no input.
    If ``every`` sets a trigger interval such as '1 minute', the query keeps running instead. Each
    batch ID is committed atomically with its rows, so a batch that Spark replays after a crash is
    detected and skipped.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        with store.run(job_name) as run:
            if "batch_id" not in run.progress or batch_id > run.progress["batch_id"]:
                process_batch(run, batch)
                run.progress["batch_id"] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch_once).trigger(**trigger)
    writer.option(
        "checkpointLocation", f"{store.root}/offsets/{job_name}"
    ).start().awaitTermination()
    if not store.current().progress:
        process_batch_once(
            create_small_dataframe(store.spark, [], stream.schema.toDDL()), _NO_BATCH
        )
