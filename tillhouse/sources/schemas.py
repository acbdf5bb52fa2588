"""Schemas of the raw tables. Shop monetary amounts are in cents; timestamps are in UTC."""

from __future__ import annotations

from tillhouse.schema import Columns

_OBJECT_ARRAY_TYPE = "array<struct<object_domain:string,database_name:string,schema_name:string,object_name:string>>"

_METERING_COLUMNS = {
    "reading_id": "bigint",
    "start_time": "timestamp_ntz",
    "service": "string",
    "storage_type": "string",
    "warehouse_id": "string",
    "warehouse_name": "string",
    "database_name": "string",
    "usage_amount": "decimal(18,9)",
    "cloud_services_adjustment": "decimal(18,9)",
}

RAW_TABLES: dict[str, Columns] = {
    "raw_customers": {"id": "string", "name": "string"},
    "raw_stores": {
        "id": "string",
        "name": "string",
        "opened_at": "timestamp_ntz",
        "tax_rate": "decimal(6,4)",
    },
    "raw_products": {
        "sku": "string",
        "name": "string",
        "type": "string",
        "price": "bigint",
        "description": "string",
    },
    "raw_supplies": {
        "id": "string",
        "name": "string",
        "cost": "bigint",
        "perishable": "boolean",
        "sku": "string",
        "loaded_at": "timestamp_ntz",
    },
    "raw_orders": {
        "id": "string",
        "store_id": "string",
        "customer": "string",
        "subtotal": "bigint",
        "tax_paid": "bigint",
        "order_total": "bigint",
        "ordered_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "raw_items": {
        "id": "string",
        "order_id": "string",
        "sku": "string",
        "loaded_at": "timestamp_ntz",
    },
    "csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "dataset": "string",
        "line_text": "string",
    },
    "query_history": {
        "query_id": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "user_name": "string",
        "warehouse_id": "string",
        "warehouse_name": "string",
        "warehouse_size": "string",
        "warehouse_type": "string",
        "query_type": "string",
        "execution_status": "string",
        "total_elapsed_time": "bigint",
        "bytes_scanned": "bigint",
        "credits_used_cloud_services": "decimal(18,9)",
        "query_tag": "string",
        "query_text": "string",
        "logged_at": "timestamp_ntz",
    },
    "access_history": {
        "query_id": "string",
        "query_start_time": "timestamp_ntz",
        "user_name": "string",
        "direct_objects": _OBJECT_ARRAY_TYPE,
        "base_objects": _OBJECT_ARRAY_TYPE,
        "modified_objects": _OBJECT_ARRAY_TYPE,
    },
    "usage_metering": _METERING_COLUMNS,
    "metering_feed": {**_METERING_COLUMNS, "loaded_at": "timestamp_ntz"},
    "rate_sheet": {
        "rate_date": "date",
        "service": "string",
        "usage_unit": "string",
        "currency": "string",
        "usage_rate": "decimal(12,6)",
        "published_at": "timestamp_ntz",
    },
    "warehouse_sizes": {
        "warehouse_size": "string",
        "warehouse_type": "string",
        "credits_per_hour": "double",
    },
}

# Table name -> arrival timestamp column.
ARRIVAL_TIME_COLUMNS = {
    "raw_orders": "loaded_at",
    "raw_items": "loaded_at",
    "raw_supplies": "loaded_at",
    "query_history": "logged_at",
    "metering_feed": "loaded_at",
    "rate_sheet": "published_at",
}
