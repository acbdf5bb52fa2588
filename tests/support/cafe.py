"""Sample cafe data with one customer, one store and one order, small enough to verify by hand.

The order contains a sandwich at 10.00 and a tea at 2.00, each with a supply cost of 1.00.
"""

from __future__ import annotations

from decimal import Decimal

from tests.support.rows import at

LOADED_AT = at("2024-05-01 13:00")


def order(**overrides) -> dict:
    amounts = {"subtotal": 1200, "tax_paid": 72, "order_total": 1272}
    timestamps = {"ordered_at": at("2024-05-01 12:30"), "loaded_at": LOADED_AT}
    return {
        "id": "o1",
        "store_id": "quay",
        "customer": "ann",
        **amounts,
        **timestamps,
        **overrides,
    }


def item(id: str | None, sku: str | None, **overrides) -> dict:
    return {"id": id, "order_id": "o1", "sku": sku, "loaded_at": LOADED_AT, **overrides}


def supply(id: str, sku: str, cost: int | None, **overrides) -> dict:
    return {"id": id, "sku": sku, "cost": cost, "loaded_at": LOADED_AT, **overrides}


def tables(**extra_rows: list[dict]) -> dict[str, list[dict]]:
    """Return the cafe's raw tables, with ``extra_rows`` appended by table name."""
    base_tables = {
        "raw_customers": [{"id": "ann", "name": "Ann"}],
        "raw_stores": [{"id": "quay", "name": "Quay", "tax_rate": Decimal("0.06")}],
        "raw_products": [
            {"sku": "melt", "type": "sandwich", "price": 1000},
            {"sku": "tea", "type": "beverage", "price": 200},
        ],
        "raw_supplies": [
            supply("bread", "melt", 100, perishable=True),
            supply("cup", "tea", 100),
        ],
        "raw_orders": [order()],
        "raw_items": [item("i1", "melt"), item("i2", "tea")],
    }
    return {name: rows + extra_rows.get(name, []) for name, rows in base_tables.items()}
