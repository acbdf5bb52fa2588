"""Registry of streaming jobs, defining each job's source tables and micro-batch handler."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.plans.live import LiveRelations
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.tables import Sources
from tillhouse.storage.store import Transaction, Store
from tillhouse.streaming import orders, sink, statements


@dataclass(frozen=True)
class StreamJob:
    """A job that streams the raw tables in ``reads`` and calls ``apply`` on each micro-batch.

    ``combine`` merges the source streams into one. If ``looks_up`` is true, ``apply`` also
    receives the lookup tables as of each batch.
    """

    name: str
    reads: tuple[str, ...]
    apply: Callable[..., None]
    looks_up: bool = False
    combine: Callable[..., DataFrame] = lambda stream: stream

    def run(
        self,
        sources: Sources,
        store: Store,
        files_per_batch: int | None = None,
        every: str | None = None,
        published: Warehouse | None = None,
    ) -> None:
        """Process all available files, or keep running if ``every`` sets a trigger interval.

        Dimensions are read from the ``published`` warehouse if given, otherwise computed per batch.
        """
        stream = self.combine(
            *[sources.stream(name, files_per_batch) for name in self.reads]
        )

        def process_batch(run: Transaction, batch: DataFrame) -> None:
            if self.looks_up:
                self.apply(run, batch, LiveRelations(sources, published=published))
            else:
                self.apply(run, batch)

        sink.run_stream_to_store(stream, store, self.name, process_batch, every)


_JOBS = (
    StreamJob(
        "order_validation", ("raw_orders",), orders.validate_orders, looks_up=True
    ),
    StreamJob("daily_sales", ("raw_orders",), orders.update_daily_sales),
    StreamJob(
        "order_items",
        ("raw_items", "raw_orders"),
        orders.match_items,
        looks_up=True,
        combine=orders.items_and_orders,
    ),
    StreamJob("warehouse_load", ("query_history",), statements.update_warehouse_load),
    StreamJob("user_sessions", ("query_history",), statements.update_user_sessions),
)

STREAM_JOBS = {job.name: job for job in _JOBS}
