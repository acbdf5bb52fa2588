SELECT location_id, month,
       row_number() OVER (PARTITION BY location_id, month ORDER BY profit DESC, product_id)::INT
           AS "position",
       product_id, product_name, units, revenue, profit
FROM (
    SELECT location_id, date_trunc('month', order_date)::DATE AS month, product_id, product_name,
           count(*) AS units, ifnull(sum(revenue_per_item), 0)::DECIMAL(26, 2) AS revenue,
           ifnull(sum(profit_per_item), 0)::DECIMAL(26, 2) AS profit
    FROM fct_order_items
    WHERE location_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY "position" <= 5
