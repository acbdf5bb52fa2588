"""Staging: one-to-one projections of raw tables, with business names, dollar amounts and dates."""

from __future__ import annotations

from tillhouse.functions.keys import surrogate_key_sql
from tillhouse.functions.money import cents_to_dollars_sql
from tillhouse.functions.select import projection

# The product types classified as food and drink. They are matched exactly.
FOOD_TYPE = "sandwich"
DRINK_TYPE = "beverage"

ORDER_AMOUNTS = ("subtotal", "tax_paid", "order_total")

customers = projection(
    "Each customer with their name as it was entered.",
    customer_id="id",
    customer_name="name",
)

locations = projection(
    "Each store with its tax rate as a fraction, and the day on which it opened.",
    location_id="id",
    location_name="name",
    tax_rate="tax_rate",
    opened_date="CAST(opened_at AS date)",
)

order_items = projection(
    "Each delivered row for a unit sold, repeats included.",
    order_item_id="id",
    order_id="order_id",
    product_id="sku",
)

orders = projection(
    "Each delivered state of an order, with its amounts in cents and in dollars.",
    order_id="id",
    location_id="store_id",
    customer_id="customer",
    **{f"{amount}_cents": amount for amount in ORDER_AMOUNTS},
    **{amount: cents_to_dollars_sql(amount) for amount in ORDER_AMOUNTS},
    ordered_at="CAST(ordered_at AS date)",
)

products = projection(
    "Each product with its price in dollars, and flags for food and drink that are never null.",
    product_id="sku",
    product_name="name",
    product_type="type",
    product_description="description",
    product_price=cents_to_dollars_sql("price"),
    is_food_item=f"type <=> '{FOOD_TYPE}'",
    is_drink_item=f"type <=> '{DRINK_TYPE}'",
)

supplies = projection(
    "Each cost that a supply has had for a product. All versions share their supply_uuid.",
    supply_uuid=surrogate_key_sql("id", "sku"),
    supply_id="id",
    product_id="sku",
    supply_name="name",
    supply_cost=cents_to_dollars_sql("cost"),
    is_perishable_supply="perishable",
)
