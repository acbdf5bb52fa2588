"""Test edge cases in dimension and fact tables against hand-computed expected values."""

from __future__ import annotations

from decimal import Decimal

from tests.support import cafe
from tests.support.cafe import item, order, supply
from tests.support.compare import assert_rows_equal
from tests.support.rows import at, raw
from tillhouse.plans.live import LiveRelations

TOTALS = ("item_count", "calculated_revenue", "total_supply_cost", "total_profit")


def build_mart(spark, **extra_rows: list[dict]) -> LiveRelations:
    tables = cafe.tables(**extra_rows)
    return LiveRelations(
        {name: raw(spark, name, *rows) for name, rows in tables.items()}
    )


def test_order_margin_is_weighted_and_average_item_margin_is_unweighted(spark):
    margin_columns = ("profit_margin_percent", "avg_item_profit_margin_percent")
    orders_df = build_mart(spark)["fct_orders"].select(
        "order_total_revenue", *TOTALS, *margin_columns
    )
    assert_rows_equal(
        orders_df, [(Decimal("12.72"), 2, 12, 2, 10, 100 * 10 / 12, (90.0 + 50.0) / 2)]
    )


def test_uses_latest_supply_cost_even_if_lower_or_null(spark):
    later_load = {"loaded_at": at("2024-06-01")}
    supplies = [
        supply("bread", "melt", 7, **later_load),
        supply("bread", "melt", 9, **later_load),
        supply("bread", "melt", None, **later_load),
        supply("cheese", "melt", 50),
        supply("cup", "tea", None, **later_load),
    ]
    relations = build_mart(spark, raw_supplies=supplies)
    assert_rows_equal(
        relations["int_product_supply_costs"],
        [("melt", Decimal("0.59")), ("tea", None)],
    )
    assert_rows_equal(
        relations["dim_products"].select("supply_cost"), [(Decimal("0.59"),), (0,)]
    )


def test_profit_for_products_without_positive_price_or_supplies(spark):
    prices = {"unpriced": None, "free": 0, "refund": -100, "unsupplied": 500}
    products_df = build_mart(
        spark,
        raw_products=[{"sku": sku, "price": price} for sku, price in prices.items()],
        raw_supplies=[supply("bag", sku, 100) for sku in prices if sku != "unsupplied"],
    )["dim_products"].filter("NOT is_food_item AND NOT is_drink_item")
    assert_rows_equal(
        products_df.select("product_id", "profit_per_unit", "profit_margin_percent"),
        [
            ("unpriced", None, 0.0),
            ("free", -1, 0.0),
            ("refund", -2, 0.0),
            ("unsupplied", 5, 100.0),
        ],
    )


def test_drops_rows_with_unmatched_order_or_product_but_keeps_unmatched_customer(spark):
    relations = build_mart(
        spark,
        raw_orders=[
            order(id="empty"),
            order(id=None),
            order(id="o2", customer="stranger"),
        ],
        raw_items=[
            item("i3", "Tea"),
            item("i4", "tea", order_id="lost"),
            item("i5", "tea", order_id=None),
            item("i6", "tea", order_id="o2"),
        ],
    )
    assert_rows_equal(
        relations["fct_order_items"].select("order_item_id"), zip(["i1", "i2", "i6"])
    )
    customer_match_df = relations["fct_orders"].selectExpr(
        "order_id", "customer_sk IS NOT NULL"
    )
    assert_rows_equal(customer_match_df, [("o1", True), ("o2", False)])


def test_duplicate_or_null_id_items_affect_sums_but_not_item_count(spark):
    orders_df = build_mart(spark, raw_items=[item("i2", "tea"), item(None, "tea")])[
        "fct_orders"
    ]
    assert_rows_equal(orders_df.select(*TOTALS), [(2, 16, 4, 12)])


def test_duplicate_order_quadruples_sums(spark):
    orders_df = build_mart(spark, raw_orders=[order()])["fct_orders"]
    assert_rows_equal(orders_df.select(*TOTALS), [(2, 48, 8, 40)])


def test_duplicate_order_with_different_amounts_produces_one_row_per_version(spark):
    orders_df = build_mart(spark, raw_orders=[order(subtotal=1100)])["fct_orders"]
    assert_rows_equal(
        orders_df.select("order_subtotal", "calculated_revenue"), [(11, 24), (12, 24)]
    )
