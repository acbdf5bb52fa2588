"""Descriptions and labels of published columns, for the catalog and downstream users."""

from __future__ import annotations

from tillhouse.plans.columns import COLUMNS

_COLUMN_DESCRIPTIONS = {
    "customer_id": "The id under which the shop system knows the customer.",
    "customer_name": "The name as it was entered; several customers may share one.",
    "customer_sk": "Hash key into dim_customers; in a fact, null if the customer is unknown.",
    "location_id": "The id under which the shop system knows the store.",
    "location_name": "What the store is called; two stores may share a name.",
    "location_sk": "Hash key into dim_locations; in a fact, null if the store is unknown.",
    "tax_rate": "The store's sales tax as a fraction, so that 0.0625 is 6.25 percent.",
    "opened_date": "The day on which the store began trading.",
    "order_id": "The id that the till gave the order; it recurs if the order was sent again.",
    "order_item_id": "The id of one unit sold; it recurs if the unit was sent again.",
    "product_id": "The stock keeping unit, compared exactly, with case and spaces.",
    "product_sk": "Hash key into dim_products, derived from the stock keeping unit.",
    "subtotal_cents": "What the order came to before tax, in cents; negative for a refund.",
    "tax_paid_cents": "The tax charged on the order, in cents.",
    "order_total_cents": "What the customer paid including tax, in cents.",
    "subtotal": "What the order came to before tax, in dollars; negative for a refund.",
    "tax_paid": "The tax charged on the order, in dollars.",
    "order_total": "What the customer paid including tax, in dollars.",
    "ordered_at": "The calendar day on which the order was placed.",
    "order_date": "The calendar day on which the order was placed.",
    "product_name": "What the product is called on the menu.",
    "product_type": "The menu category as delivered, such as sandwich or beverage.",
    "product_description": "The menu's text about the product.",
    "product_price": "The current list price of one unit before tax, in dollars.",
    "is_food_item": "Whether the type is exactly sandwich; false if it is unknown.",
    "is_drink_item": "Whether the type is exactly beverage; false if it is unknown.",
    "supply_uuid": "Hash of the supply and its product, shared by all versions of that cost.",
    "supply_id": "The ingredient or packaging; one supply can go into many products.",
    "supply_name": "What the ingredient or packaging is called.",
    "supply_cost": "The latest cost of all supplies for one unit, in dollars; 0 if unknown.",
    "is_perishable_supply": "Whether the supply spoils if it is not used in time.",
    "total_supply_cost": "The latest costs of the supplies for one unit, added up, in dollars.",
    "profit_per_unit": "List price less supply cost of one unit, in dollars.",
    "profit_margin_percent": "Profit per 100 dollars of list price; 0 unless that is positive.",
    "unit_price": "The product's current list price, in dollars, not that on the day of sale.",
    "unit_supply_cost": "The product's latest supply cost, in dollars; 0 if unknown.",
    "revenue_per_item": "What this unit adds to revenue, in dollars: its list price.",
    "cost_per_item": "What this unit adds to costs, in dollars: its supplies.",
    "profit_per_item": "This unit's revenue less its cost, in dollars.",
    "order_total_revenue": "What the customer paid including tax, in dollars, as the till has it.",
    "order_subtotal": "What the order came to before tax, in dollars, as the till has it.",
    "order_tax": "The tax charged on the order, in dollars, as the till has it.",
    "item_count": "The number of different item ids in the order that have a known product.",
    "calculated_revenue": "The list prices of the order's items, added up, in dollars.",
    "total_profit": "The revenue of the order's items less their supply costs, in dollars.",
    "avg_item_profit_margin_percent": "The plain mean of the items' margins, cheap or dear alike.",
    "date": "The calendar day that the figures are for, on the UTC clock.",
    "service": "The kind of usage as the platform bills it, such as Compute or Storage.",
    "storage_type": "For storage, what kind of data is stored; otherwise null.",
    "warehouse_id": "The lasting id of a compute cluster, whatever it is renamed to.",
    "warehouse_name": "What the compute cluster was called at the time; null if none was used.",
    "warehouse_size": "The size class of a compute cluster, which sets its price per hour.",
    "warehouse_type": "Whether a compute cluster is a standard or a high-memory one.",
    "database_name": "The database that storage or a serverless task is billed to, if any.",
    "usage": "The metered amount in the service's own unit, before any allowance.",
    "usage_net_cloud_services": "The metered amount once the free allowance is taken off.",
    "spend": "The metered amount at that day's price; null if no price is known.",
    "spend_net_cloud_services": "What is actually charged once the free allowance is taken off.",
    "currency": "The money in which the price and the spend are stated.",
    "usage_unit": "What the service is metered in: credits or terabytes.",
    "usage_rate": "The price of one unit that day, carried forward where none was published.",
    "node_name": "The model, test or other step that the build tool was running.",
    "node_resource_type": "What kind of step the build tool was running, such as model or test.",
    "node_materialized": "How the step stores its result, such as table or view.",
    "project_name": "The build project to which the step belongs.",
    "start_time": "When the statement began to run, on the UTC clock.",
    "end_time": "When the statement finished or failed, on the UTC clock.",
    "user_name": "The account under which the statement ran.",
    "total_elapsed_time": "How long the statement took, in milliseconds.",
    "bytes_scanned": "How much stored data the statement read.",
    "credits_used_cloud_services": "Credits for planning and metadata work, outside any cluster.",
    "query_id": "The platform's id of the statement, the same in all of its logs.",
    "query_start_time": "When the accessing statement began to run, on the UTC clock.",
    "full_table_name": "Database, schema and table with dots between them; case matters.",
    "_unique_id": "Hash of the statement and the table, different in every row.",
    "credits_per_hour": "What a running cluster of this size and type is charged for an hour.",
    "credits_per_minute": "A sixtieth of the hourly charge.",
    "credits_per_second": "The hourly charge divided by 3,600.",
    "valid_from": "The start of the first statement that saw this name and size.",
    "valid_to": "When the next name or size was first seen; null while this one holds.",
    "is_current": "Whether this is the cluster's latest known name and size.",
    "is_carried": "Whether the price was published for an earlier day and carried forward.",
    "hour_start": "The beginning of the clock hour that the figures are for.",
    "compute_credits": "The statement's share of what its cluster was metered while it ran.",
    "compute_cost": "The statement's compute credits at the price of the days on which it ran.",
    "cloud_services_cost": "Its planning and metadata credits, at the price of its first day.",
    "query_cost": "What the statement cost in all: compute and cloud services together.",
    "is_tool_query": "Whether the build tool signed the statement as its own.",
    "tables_read": "How many different tables the statement read in the end, behind any views.",
    "object_domain": "The kind of object: table, view, secure view, stage or function.",
    "full_object_name": "Database, schema and object with dots between them; case matters.",
    "is_direct": "Whether the statement's text names the object.",
    "is_base": "Whether the statement read the object in the end, behind any views.",
    "is_modified": "Whether the statement wrote to the object.",
}

# Overrides for columns whose meaning differs in a specific relation.
_DESCRIPTION_OVERRIDES = {
    (
        "stg_supplies",
        "supply_cost",
    ): "One version of this supply's cost per unit, in dollars.",
    (
        "fct_orders",
        "total_supply_cost",
    ): "The supply costs of the order's items, in dollars.",
    ("fct_orders", "profit_margin_percent"): (
        "The order's profit per 100 dollars of its items' revenue; 0 unless that is positive."
    ),
}

_LABEL_REPLACEMENTS = {
    "sk": "key",
    "id": "ID",
    "uuid": "key",
    "avg": "average",
    "percent": "(%)",
}


def label_of(name: str) -> str:
    """Format a column or metric name as a display label."""
    label = " ".join(
        _LABEL_REPLACEMENTS.get(word, word) for word in name.strip("_").split("_")
    )
    return label[0].upper() + label[1:]


def get_column_description(relation: str, column: str) -> str:
    """Return a column's description, or an empty string if undeclared (e.g. report columns)."""
    if column not in COLUMNS.get(relation, ()):
        return ""
    return _DESCRIPTION_OVERRIDES.get((relation, column)) or _COLUMN_DESCRIPTIONS.get(
        column, ""
    )
