-- The answer to the default request, each store's quarters.
SELECT 'QUARTER' AS grain, period_start, location_name, is_drink_item,
       sum(revenue_per_item)::DECIMAL(26, 2) AS total_revenue,
       sum(profit_per_item)::DECIMAL(26, 2) AS total_profit,
       avg(profit_margin_percent) AS avg_profit_margin,
       avg(product_price) FILTER (nth_sale = 1) AS avg_product_price
FROM (
    SELECT item.*, location_name, is_drink_item, product_price,
           date_trunc('quarter', order_date)::DATE AS period_start,
           row_number() OVER (PARTITION BY period_start, location_name, product_sk) AS nth_sale
    FROM fct_order_items item
    LEFT JOIN dim_locations USING (location_sk)
    LEFT JOIN dim_products USING (product_sk)
)
GROUP BY period_start, location_name, is_drink_item
