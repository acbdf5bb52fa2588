"""Registry of incremental jobs, keyed by target. Each call is one run against the job's store."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from tillhouse.incremental import costs, logs, sales
from tillhouse.operators.frames import Tables
from tillhouse.storage.store import Store

# Takes the store, the input tables and a cutoff. Rows arriving at or after it wait for a later run.
RefreshJob = Callable[[Store, Tables, datetime | None], None]

REFRESH_JOBS: dict[str, RefreshJob] = {
    "orders": sales.upsert_orders,
    "fct_order_items": sales.refresh_item_fact,
    "fct_orders": sales.refresh_order_fact,
    "facts": sales.refresh_facts,
    "query_log": logs.append_query_log,
    "tool_queries": logs.append_tool_queries,
    "object_access": logs.append_object_access,
    "warehouse_history": logs.refresh_warehouse_history,
    "cost_per_query": costs.refresh_statement_costs,
    "query_history_enriched": costs.refresh_enriched_log,
}
