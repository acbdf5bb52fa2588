WITH mixes AS (
    SELECT order_id,
           CASE WHEN bool_or(is_food_item) AND bool_or(is_drink_item) THEN 'food_and_drink'
                WHEN bool_or(is_food_item) THEN 'food'
                WHEN bool_or(is_drink_item) THEN 'drink'
                ELSE 'other' END AS mix
    FROM fct_order_items JOIN dim_products USING (product_sk)
    GROUP BY order_id
)
SELECT location_id, date_trunc('month', order_date)::DATE AS month, mix,
       count(DISTINCT order_id) AS orders, count(*) AS units,
       ifnull(sum(revenue_per_item), 0)::DECIMAL(26, 2) AS revenue,
       ifnull(sum(profit_per_item), 0)::DECIMAL(26, 2) AS profit
FROM fct_order_items JOIN mixes USING (order_id)
GROUP BY ALL
