"""Registry of published relations with their layers, definitions, inputs and tests, by project."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.analytics import baskets, sales
from tillhouse.analytics.supplies import consumption, cost_at_order_time
from tillhouse.learning.segments import segment_customers
from tillhouse.lineage import tables as lineage
from tillhouse.marts import dimensions, facts, staging, supplies
from tillhouse.monitoring import access, costs, spend, statements, warehouses
from tillhouse.plans.columns import COLUMNS
from tillhouse.quality import audits, loads
from tillhouse.quality.checks import Check, NotNull, Relationships, Unique
from tillhouse.schema import Columns
from tillhouse.storage.layouts import BucketedByPeriod, ByPeriod, DealtByPeriod, Plain

BRONZE, SILVER, GOLD = "BRONZE", "SILVER", "GOLD"
PLATFORM, REPORTING = "PLATFORM", "REPORTING"
VIEW, TABLE = "view", "table"

Definition = Callable[..., DataFrame]

# Size threshold for broadcasting a dimension's keys in the foreign key checks of a fact table.
_DIMENSION_BYTES = 64 << 20


@dataclass(frozen=True)
class Relation:
    """A published view or table, built by applying ``define`` to raw tables or other relations.

    If ``columns`` is declared, the published schema must match it. ``by_month_of`` names a date
    column used to partition a table by month and sort its files. A definition that accepts ``deal``
    controls where that repartitioning happens, for example before adding wide columns. If it also
    accepts ``align``, a large table can be bucketed on the join key named in ``bucketed_by``.
    """

    name: str
    layer: str
    materialization: str
    define: Definition
    inputs: tuple[str, ...]
    columns: Columns
    checks: tuple[Check, ...] = ()
    by_month_of: str | None = None
    bucketed_by: str | None = None

    @property
    def description(self) -> str:
        """The first line of the definition's docstring."""
        return (self.define.__doc__ or "").partition("\n")[0]

    @property
    def needs(self) -> set[str]:
        """The upstream dependencies required to build and test the relation."""
        return {*self.inputs, *(name for check in self.checks for name in check.reads)}

    @property
    def layout(self) -> Plain:
        """The default, non-bucketed storage layout for the output of ``to_publish``."""
        if not self.by_month_of:
            return Plain()
        return (DealtByPeriod if self.takes("deal") else ByPeriod)(
            self.by_month_of, "MONTH"
        )

    def takes(self, *parameters: str) -> bool:
        """Return whether the definition accepts all of the given parameters."""
        return inspect.signature(self.define).parameters.keys() >= set(parameters)

    def to_publish(self, *inputs: DataFrame, layout: Plain | None = None) -> DataFrame:
        """Build the DataFrame to publish, prepared for ``layout`` (default: ``self.layout``)."""
        layout = layout or self.layout
        if isinstance(layout, BucketedByPeriod):
            return self.define(*inputs, deal=layout.deal, align=layout.deal)
        if isinstance(layout, DealtByPeriod):
            return self.define(*inputs, deal=layout.deal)
        return self.define(*inputs)


Project = Mapping[str, Relation]


def _view(name: str, layer: str, definition: Definition, *inputs: str) -> Relation:
    return Relation(name, layer, VIEW, definition, inputs, COLUMNS[name])


def _dimension(name: str, definition: Definition, *inputs: str, key: str) -> Relation:
    """Declare a dimension table with unique and not-null checks on ``key``."""
    return Relation(
        name,
        SILVER,
        TABLE,
        definition,
        inputs,
        COLUMNS[name],
        (Unique(key), NotNull(key)),
    )


def _fact(
    name: str,
    definition: Definition,
    *inputs: str,
    keys: Mapping[str, str],
    by: str | None = None,
) -> Relation:
    """Declare a fact table whose foreign ``keys`` are checked against their dimensions."""
    checks = tuple(
        Relationships(key, parent, _DIMENSION_BYTES) for key, parent in keys.items()
    )
    return Relation(
        name, SILVER, TABLE, definition, inputs, COLUMNS[name], checks, "order_date", by
    )


def _cost_table(name: str, definition: Definition, *inputs: str) -> Relation:
    return Relation(name, PLATFORM, TABLE, definition, inputs, COLUMNS[name])


def _report(name: str, definition: Definition, *inputs: str) -> Relation:
    return Relation(name, REPORTING, TABLE, definition, inputs, columns={})


def _project(*relations: Relation) -> Project:
    return {relation.name: relation for relation in relations}


_DIMENSION_FOREIGN_KEYS = {
    "customer_sk": "dim_customers",
    "location_sk": "dim_locations",
}

SALES = _project(
    _view("stg_customers", BRONZE, staging.customers, "raw_customers"),
    _view("stg_locations", BRONZE, staging.locations, "raw_stores"),
    _view("stg_order_items", BRONZE, staging.order_items, "raw_items"),
    _view("stg_orders", BRONZE, staging.orders, "raw_orders"),
    _view("stg_products", BRONZE, staging.products, "raw_products"),
    _view("stg_supplies", BRONZE, staging.supplies, "raw_supplies"),
    _view("int_product_supply_costs", SILVER, supplies.product_costs, "raw_supplies"),
    _dimension(
        "dim_customers", dimensions.customers, "stg_customers", key="customer_sk"
    ),
    _dimension(
        "dim_locations", dimensions.locations, "stg_locations", key="location_sk"
    ),
    _dimension(
        "dim_products",
        dimensions.products,
        "stg_products",
        "int_product_supply_costs",
        key="product_sk",
    ),
    _fact(
        "fct_order_items",
        facts.item_fact,
        "stg_order_items",
        "stg_orders",
        "dim_customers",
        "dim_locations",
        "dim_products",
        keys={**_DIMENSION_FOREIGN_KEYS, "product_sk": "dim_products"},
        by="order_id",
    ),
    _fact(
        "fct_orders",
        facts.order_fact,
        "fct_order_items",
        "stg_orders",
        keys=_DIMENSION_FOREIGN_KEYS,
    ),
)

MONITORING = _project(
    _view(
        "monitoring_daily_spend",
        GOLD,
        spend.daily_spend,
        "usage_metering",
        "rate_sheet",
    ),
    _view("monitoring_tool_queries", GOLD, statements.tool_queries, "query_history"),
    _view(
        "monitoring_base_table_access", GOLD, access.base_table_access, "access_history"
    ),
    _view(
        "monitoring_direct_table_access",
        GOLD,
        access.direct_table_access,
        "access_history",
    ),
    _view(
        "monitoring_warehouse_credits_map",
        GOLD,
        warehouses.credits_map,
        "warehouse_sizes",
    ),
    _view("monitoring_warehouse_history", GOLD, warehouses.history, "query_history"),
)

_SPEND_INPUTS = ("usage_metering", "daily_rates")

COSTS = _project(
    _cost_table("daily_rates", spend.daily_rates, "usage_metering", "rate_sheet"),
    _cost_table("hourly_spend", spend.hourly_spend, *_SPEND_INPUTS),
    _cost_table(
        "cost_per_query", costs.statement_costs, "query_history", *_SPEND_INPUTS
    ),
    _cost_table(
        "query_history_enriched",
        costs.enriched_log,
        "query_history",
        "access_history",
        *_SPEND_INPUTS,
    ),
    _view("query_object_access", PLATFORM, access.object_access, "access_history"),
)

REPORTS = _project(
    _report("top_products_by_store", sales.top_products, "fct_order_items"),
    _report("store_sales_trend", sales.sales_trend, "fct_orders"),
    _report("customer_cohorts", sales.cohorts, "fct_orders"),
    _report("customer_segments", segment_customers, "fct_order_items"),
    _report("customer_sketches", sales.customer_sketches, "stg_orders"),
    _report("approx_distinct_customers", sales.customer_reach, "customer_sketches"),
    _report("basket_mix", baskets.basket_mix, "fct_order_items"),
    _report("product_pairs", baskets.product_pairs, "fct_order_items"),
    _report("latest_supply_versions", supplies.latest_versions, "raw_supplies"),
    _report("supply_cost_history", supplies.cost_history, "raw_supplies"),
    _report(
        "supply_consumption", consumption, "fct_order_items", "latest_supply_versions"
    ),
    _report(
        "item_cost_at_order_time",
        cost_at_order_time,
        "fct_order_items",
        "supply_cost_history",
    ),
    _report("dq_order_totals", audits.unbalanced_orders, "stg_orders"),
    _report("dq_order_corrections", loads.order_corrections, "raw_orders"),
    _report(
        "dq_revenue_reconciliation",
        audits.unreconciled_orders,
        "fct_orders",
        "stg_orders",
    ),
    _report(
        "dq_dropped_rows",
        audits.dropped_rows,
        "stg_order_items",
        "stg_orders",
        "stg_products",
    ),
    _report("spend_spikes", spend.spend_spikes, "monitoring_daily_spend"),
    _report("node_cost_by_month", costs.node_costs, "query_history", *_SPEND_INPUTS),
    _report(
        "query_pattern_costs", costs.pattern_costs, "query_history", *_SPEND_INPUTS
    ),
    _report("build_run_summary", statements.build_runs, "query_history"),
    _report(
        "warehouses_current", warehouses.current_states, "monitoring_warehouse_history"
    ),
    _report(
        "warehouse_idle_credits",
        warehouses.idle_credits,
        "query_history",
        "usage_metering",
    ),
    _report("warehouse_peak_concurrency", warehouses.peak_concurrency, "query_history"),
    _report("table_usage", access.table_usage, "access_history"),
    _report("table_lineage_edges", lineage.lineage_edges, "access_history"),
    _report(
        "freshness_gate", lineage.freshness, "table_lineage_edges", "access_history"
    ),
    _report(
        "rebuild_selection", lineage.to_rebuild, "table_lineage_edges", "freshness_gate"
    ),
    _report("build_waves", lineage.waves, "table_lineage_edges"),
    _report(
        "table_build_cost",
        lineage.build_costs,
        "table_lineage_edges",
        "access_history",
        "cost_per_query",
    ),
)

# The daily build publishes bronze, silver and gold. Costs and reports can be scheduled separately.
DAILY: Project = {**SALES, **MONITORING}
RELATIONS: Project = {**DAILY, **COSTS, **REPORTS}
PROJECTS = {
    "daily": DAILY,
    "sales": SALES,
    "costs": COSTS,
    "reports": REPORTS,
    "all": RELATIONS,
}
