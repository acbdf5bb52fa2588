SELECT customer_sk, location_sk, product_sk, order_item_id, order_id, product_id,
       customer_id, location_id, ordered_at AS order_date, product_name, product_type,
       product_price AS unit_price, supply_cost AS unit_supply_cost,
       product_price AS revenue_per_item, supply_cost AS cost_per_item,
       profit_per_unit AS profit_per_item, profit_margin_percent
FROM stg_order_items
JOIN stg_orders USING (order_id)
JOIN dim_products USING (product_id)
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_locations USING (location_id)
