"""Catalog of the metrics, dimensions and joins available for each relation."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from tillhouse.functions.clock import DATE_GRAINS, TIME_GRAINS
from tillhouse.functions.money import in_thousands
from tillhouse.plans.columns import COLUMNS
from tillhouse.plans.glossary import get_column_description

SUM = "sum"
AVERAGE = "average"
COUNT = "count"
COUNT_DISTINCT = "count_distinct"
MIN, MAX = "min", "max"

_AGGREGATION_DESCRIPTIONS = {
    SUM: "The sum of",
    AVERAGE: "The unweighted mean, nulls aside, of",
    COUNT: "The number of rows that have a value in",
    COUNT_DISTINCT: "The number of different values of",
    MIN: "The least value of",
    MAX: "The greatest value of",
}

_GRAINS_BY_TYPE = {"date": DATE_GRAINS, "timestamp_ntz": TIME_GRAINS}


@dataclass(frozen=True)
class Metric:
    """An aggregate of one column. If ``display`` is set, results also include a formatted column."""

    kind: str
    column: str
    display: Callable[[Column], Column] | None = None
    is_unique: bool = False

    @property
    def computed_as(self) -> str:
        """The aggregation to run. A distinct count becomes a plain count if ``is_unique`` is set."""
        return COUNT if self.kind == COUNT_DISTINCT and self.is_unique else self.kind

    def description(self, relation: str) -> str:
        """Describe the metric's aggregation and its source column in ``relation``."""
        return f"{_AGGREGATION_DESCRIPTIONS[self.kind]} {self.column}. {get_column_description(relation, self.column)}"


@dataclass(frozen=True)
class Join:
    """A left join on a shared ``key`` column. ``to_many`` marks joins that can fan out."""

    key: str
    to_many: bool = False


@dataclass(frozen=True)
class Model:
    """A relation's metrics and available joins, with the largest joined table listed last."""

    metrics: Mapping[str, Metric] = field(default_factory=dict)
    joins: Mapping[str, Join] = field(default_factory=dict)


def get_dimensions(relation: str) -> list[str]:
    """Return the columns to group and filter by, excluding internal ones prefixed with ``_``."""
    return [column for column in COLUMNS[relation] if not column.startswith("_")]


def get_time_grains(relation: str, column: str) -> tuple[str, ...]:
    """Return a column's supported time grains, finest first; empty for non-temporal columns."""
    return _GRAINS_BY_TYPE.get(COLUMNS[relation][column], ())


_DIMENSION_JOINS = {
    "dim_locations": Join("location_sk"),
    "dim_customers": Join("customer_sk"),
}

_TABLE_ACCESS_MODEL = Model(
    {"count_unique_id": Metric(COUNT_DISTINCT, "_unique_id", is_unique=True)}
)

# Metrics are keyed by the names that dashboards use to request them.
MODELS: dict[str, Model] = {relation: Model() for relation in COLUMNS} | {
    "stg_orders": Model(
        {
            "total_order_count": Metric(COUNT_DISTINCT, "order_id"),
            "total_sales": Metric(SUM, "subtotal", display=in_thousands),
        }
    ),
    "int_product_supply_costs": Model(
        {
            "total_supply_cost_sum": Metric(SUM, "total_supply_cost"),
            "avg_supply_cost": Metric(AVERAGE, "total_supply_cost"),
        }
    ),
    "dim_locations": Model({"avg_tax_rate": Metric(AVERAGE, "tax_rate")}),
    "dim_products": Model(
        {
            "total_product_price": Metric(SUM, "product_price"),
            "avg_product_price": Metric(AVERAGE, "product_price"),
            "total_supply_cost": Metric(SUM, "supply_cost"),
            "avg_supply_cost": Metric(AVERAGE, "supply_cost"),
            "total_profit_per_unit": Metric(SUM, "profit_per_unit"),
            "avg_profit_per_unit": Metric(AVERAGE, "profit_per_unit"),
            "avg_profit_margin": Metric(AVERAGE, "profit_margin_percent"),
        }
    ),
    "fct_order_items": Model(
        {
            "total_unit_price": Metric(SUM, "unit_price"),
            "avg_unit_price": Metric(AVERAGE, "unit_price"),
            "total_unit_supply_cost": Metric(SUM, "unit_supply_cost"),
            "avg_unit_supply_cost": Metric(AVERAGE, "unit_supply_cost"),
            "total_revenue": Metric(SUM, "revenue_per_item"),
            "avg_revenue_per_item": Metric(AVERAGE, "revenue_per_item"),
            "total_cost": Metric(SUM, "cost_per_item"),
            "avg_cost_per_item": Metric(AVERAGE, "cost_per_item"),
            "total_profit": Metric(SUM, "profit_per_item"),
            "avg_profit_per_item": Metric(AVERAGE, "profit_per_item"),
            "avg_profit_margin": Metric(AVERAGE, "profit_margin_percent"),
            "item_rows": Metric(COUNT, "product_id"),
        },
        {"dim_products": Join("product_sk"), **_DIMENSION_JOINS},
    ),
    "fct_orders": Model(
        {
            "total_orders": Metric(COUNT, "item_count"),
            "total_revenue": Metric(SUM, "order_total_revenue"),
            "avg_order_revenue": Metric(AVERAGE, "order_total_revenue"),
            "total_subtotal": Metric(SUM, "order_subtotal"),
            "avg_subtotal": Metric(AVERAGE, "order_subtotal"),
            "total_tax": Metric(SUM, "order_tax"),
            "avg_tax": Metric(AVERAGE, "order_tax"),
            "total_items": Metric(SUM, "item_count"),
            "avg_items_per_order": Metric(AVERAGE, "item_count"),
            "total_calculated_revenue": Metric(SUM, "calculated_revenue"),
            "avg_calculated_revenue": Metric(AVERAGE, "calculated_revenue"),
            "total_supply_cost_sum": Metric(SUM, "total_supply_cost"),
            "avg_supply_cost": Metric(AVERAGE, "total_supply_cost"),
            "total_profit_sum": Metric(SUM, "total_profit"),
            "avg_profit": Metric(AVERAGE, "total_profit"),
            "avg_profit_margin": Metric(AVERAGE, "profit_margin_percent"),
            "avg_item_profit_margin": Metric(AVERAGE, "avg_item_profit_margin_percent"),
            "first_order_date": Metric(MIN, "order_date"),
            "last_order_date": Metric(MAX, "order_date"),
        },
        {**_DIMENSION_JOINS, "fct_order_items": Join("order_id", to_many=True)},
    ),
    "monitoring_daily_spend": Model(
        {
            "total_usage": Metric(SUM, "usage"),
            "avg_usage": Metric(AVERAGE, "usage"),
            "total_usage_net_cloud_services": Metric(SUM, "usage_net_cloud_services"),
            "avg_usage_net_cloud_services": Metric(AVERAGE, "usage_net_cloud_services"),
            "total_spend": Metric(SUM, "spend"),
            "avg_spend": Metric(AVERAGE, "spend"),
            "total_spend_net_cloud_services": Metric(SUM, "spend_net_cloud_services"),
            "avg_spend_net_cloud_services": Metric(AVERAGE, "spend_net_cloud_services"),
            "avg_usage_rate": Metric(AVERAGE, "usage_rate"),
        }
    ),
    "monitoring_tool_queries": Model(
        {
            "total_elapsed_time_sum": Metric(SUM, "total_elapsed_time"),
            "avg_elapsed_time": Metric(AVERAGE, "total_elapsed_time"),
            "total_bytes_scanned": Metric(SUM, "bytes_scanned"),
            "avg_bytes_scanned": Metric(AVERAGE, "bytes_scanned"),
            "total_credits_used_cloud_services": Metric(
                SUM, "credits_used_cloud_services"
            ),
            "avg_credits_used_cloud_services": Metric(
                AVERAGE, "credits_used_cloud_services"
            ),
        }
    ),
    "monitoring_base_table_access": _TABLE_ACCESS_MODEL,
    "monitoring_direct_table_access": _TABLE_ACCESS_MODEL,
    "monitoring_warehouse_credits_map": Model(
        {
            "avg_credits_per_hour": Metric(AVERAGE, "credits_per_hour"),
            "avg_credits_per_minute": Metric(AVERAGE, "credits_per_minute"),
            "avg_credits_per_second": Metric(AVERAGE, "credits_per_second"),
        }
    ),
    "monitoring_warehouse_history": Model(
        {
            "periods": Metric(COUNT, "valid_from"),
            "warehouses": Metric(COUNT_DISTINCT, "warehouse_id"),
        }
    ),
    "hourly_spend": Model(
        {
            "total_usage": Metric(SUM, "usage"),
            "avg_usage": Metric(AVERAGE, "usage"),
            "total_spend": Metric(SUM, "spend"),
            "avg_spend": Metric(AVERAGE, "spend"),
            "total_spend_net_cloud_services": Metric(SUM, "spend_net_cloud_services"),
            "avg_spend_net_cloud_services": Metric(AVERAGE, "spend_net_cloud_services"),
        }
    ),
    "cost_per_query": Model(
        {
            "total_compute_credits": Metric(SUM, "compute_credits"),
            "avg_compute_credits": Metric(AVERAGE, "compute_credits"),
            "total_compute_cost": Metric(SUM, "compute_cost"),
            "avg_compute_cost": Metric(AVERAGE, "compute_cost"),
        }
    ),
    "query_history_enriched": Model(
        {
            "statements": Metric(COUNT, "query_id"),
            "total_query_cost": Metric(SUM, "query_cost"),
            "avg_query_cost": Metric(AVERAGE, "query_cost"),
        }
    ),
    "query_object_access": Model(
        {
            "accesses": Metric(COUNT, "query_id"),
            "users": Metric(COUNT_DISTINCT, "user_name"),
        }
    ),
}
