"""Declared schemas of the published relations. The build rejects output that does not match."""

from __future__ import annotations

from tillhouse.functions.money import MONEY, MONEY_TOTAL
from tillhouse.monitoring.spend import USAGE_TOTAL_TYPE
from tillhouse.schema import Columns

_CUSTOMER_COLUMNS = {"customer_id": "string", "customer_name": "string"}

_LOCATION_COLUMNS = {
    "location_id": "string",
    "location_name": "string",
    "tax_rate": "decimal(6,4)",
    "opened_date": "date",
}

_PRODUCT_COLUMNS = {
    "product_id": "string",
    "product_name": "string",
    "product_type": "string",
    "product_description": "string",
    "product_price": MONEY,
    "is_food_item": "boolean",
    "is_drink_item": "boolean",
}

_ITEM_COLUMNS = {
    "order_item_id": "string",
    "order_id": "string",
    "product_id": "string",
}

_ORDER_HEADER_COLUMNS = {
    "customer_id": "string",
    "location_id": "string",
    "order_date": "date",
}

_USAGE_AND_SPEND_COLUMNS = {
    "usage": USAGE_TOTAL_TYPE,
    "usage_net_cloud_services": USAGE_TOTAL_TYPE,
    "spend": "double",
    "spend_net_cloud_services": "double",
}

_TABLE_ACCESS_COLUMNS = {
    "query_start_time": "timestamp_ntz",
    "user_name": "string",
    "full_table_name": "string",
    "query_id": "string",
    "_unique_id": "string",
}

COLUMNS: dict[str, Columns] = {
    "stg_customers": _CUSTOMER_COLUMNS,
    "stg_locations": _LOCATION_COLUMNS,
    "stg_order_items": _ITEM_COLUMNS,
    "stg_orders": {
        "order_id": "string",
        "location_id": "string",
        "customer_id": "string",
        "subtotal_cents": "bigint",
        "tax_paid_cents": "bigint",
        "order_total_cents": "bigint",
        "subtotal": MONEY,
        "tax_paid": MONEY,
        "order_total": MONEY,
        "ordered_at": "date",
    },
    "stg_products": _PRODUCT_COLUMNS,
    "stg_supplies": {
        "supply_uuid": "string",
        "supply_id": "string",
        "product_id": "string",
        "supply_name": "string",
        "supply_cost": MONEY,
        "is_perishable_supply": "boolean",
    },
    "int_product_supply_costs": {"product_id": "string", "total_supply_cost": MONEY},
    "dim_customers": {"customer_sk": "string", **_CUSTOMER_COLUMNS},
    "dim_locations": {"location_sk": "string", **_LOCATION_COLUMNS},
    "dim_products": {
        "product_sk": "string",
        **_PRODUCT_COLUMNS,
        "supply_cost": MONEY,
        "profit_per_unit": MONEY,
        "profit_margin_percent": "double",
    },
    "fct_order_items": {
        "customer_sk": "string",
        "location_sk": "string",
        "product_sk": "string",
        **_ITEM_COLUMNS,
        **_ORDER_HEADER_COLUMNS,
        "product_name": "string",
        "product_type": "string",
        "unit_price": MONEY,
        "unit_supply_cost": MONEY,
        "revenue_per_item": MONEY,
        "cost_per_item": MONEY,
        "profit_per_item": MONEY,
        "profit_margin_percent": "double",
    },
    "fct_orders": {
        "customer_sk": "string",
        "location_sk": "string",
        "order_id": "string",
        **_ORDER_HEADER_COLUMNS,
        "order_total_revenue": MONEY,
        "order_subtotal": MONEY,
        "order_tax": MONEY,
        "item_count": "bigint",
        "calculated_revenue": MONEY_TOTAL,
        "total_supply_cost": MONEY_TOTAL,
        "total_profit": MONEY_TOTAL,
        "profit_margin_percent": "double",
        "avg_item_profit_margin_percent": "double",
    },
    "monitoring_daily_spend": {
        "date": "date",
        "service": "string",
        "storage_type": "string",
        "warehouse_name": "string",
        "database_name": "string",
        **_USAGE_AND_SPEND_COLUMNS,
        "currency": "string",
        "usage_unit": "string",
        "usage_rate": "decimal(12,6)",
    },
    "monitoring_tool_queries": {
        "node_name": "string",
        "node_resource_type": "string",
        "node_materialized": "string",
        "project_name": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "warehouse_name": "string",
        "user_name": "string",
        "total_elapsed_time": "bigint",
        "bytes_scanned": "bigint",
        "credits_used_cloud_services": "decimal(18,9)",
        "query_id": "string",
    },
    "monitoring_base_table_access": _TABLE_ACCESS_COLUMNS,
    "monitoring_direct_table_access": _TABLE_ACCESS_COLUMNS,
    "monitoring_warehouse_credits_map": {
        "warehouse_size": "string",
        "warehouse_type": "string",
        "credits_per_hour": "double",
        "credits_per_minute": "double",
        "credits_per_second": "double",
    },
    "monitoring_warehouse_history": {
        "warehouse_id": "string",
        "warehouse_name": "string",
        "warehouse_size": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    "daily_rates": {
        "date": "date",
        "service": "string",
        "usage_rate": "decimal(12,6)",
        "usage_unit": "string",
        "currency": "string",
        "is_carried": "boolean",
    },
    "hourly_spend": {
        "hour_start": "timestamp_ntz",
        "service": "string",
        **_USAGE_AND_SPEND_COLUMNS,
    },
    "cost_per_query": {
        "query_id": "string",
        "warehouse_id": "string",
        "start_time": "timestamp_ntz",
        "compute_credits": "double",
        "compute_cost": "double",
    },
    "query_history_enriched": {
        "query_id": "string",
        "start_time": "timestamp_ntz",
        "user_name": "string",
        "warehouse_name": "string",
        "is_tool_query": "boolean",
        "project_name": "string",
        "node_name": "string",
        "compute_cost": "double",
        "cloud_services_cost": "double",
        "query_cost": "double",
        "tables_read": "bigint",
    },
    "query_object_access": {
        "query_id": "string",
        "query_start_time": "timestamp_ntz",
        "user_name": "string",
        "object_domain": "string",
        "full_object_name": "string",
        "is_direct": "boolean",
        "is_base": "boolean",
        "is_modified": "boolean",
    },
}
