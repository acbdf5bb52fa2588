SELECT customer_name, location_name, is_food_item, is_drink_item,
       sum(revenue_per_item)::DECIMAL(26, 2) AS total_revenue,
       sum(cost_per_item)::DECIMAL(26, 2) AS total_cost,
       sum(profit_per_item)::DECIMAL(26, 2) AS total_profit,
       avg(item.profit_margin_percent) AS avg_profit_margin
FROM fct_order_items item
LEFT JOIN dim_customers USING (customer_sk)
LEFT JOIN dim_locations USING (location_sk)
LEFT JOIN dim_products USING (product_sk)
GROUP BY ALL
