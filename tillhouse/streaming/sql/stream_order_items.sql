SELECT i.id AS order_item_id, order_id, product_id, customer AS customer_id,
       store_id AS location_id, ordered_at::DATE AS order_date, product_price AS revenue_per_item,
       supply_cost AS cost_per_item, profit_per_unit AS profit_per_item
FROM raw_items i
JOIN raw_orders o ON o.id = i.order_id
    AND o.loaded_at BETWEEN i.loaded_at - INTERVAL 168 HOUR AND i.loaded_at + INTERVAL 168 HOUR
JOIN dim_products ON product_id = sku
