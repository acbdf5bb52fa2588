WITH pairs AS (
    SELECT o.location_id, product_type, order_total_revenue, revenue_per_item, profit_per_item,
           row_number() OVER (PARTITION BY o.location_id, product_type, o.n) = 1 AS counts_order,
           row_number() OVER (PARTITION BY o.location_id, product_type, i.n) = 1 AS counts_item
    FROM (SELECT *, row_number() OVER () AS n FROM fct_orders) o
    JOIN (SELECT *, row_number() OVER () AS n FROM fct_order_items) i USING (order_id)
)
SELECT location_id, product_type, count(*) FILTER (counts_order) AS total_orders,
       (sum(order_total_revenue) FILTER (counts_order))::DECIMAL(26, 2) AS total_order_revenue,
       avg(order_total_revenue) FILTER (counts_order) AS avg_order_revenue,
       count(*) FILTER (counts_item) AS item_rows,
       (sum(revenue_per_item) FILTER (counts_item))::DECIMAL(26, 2) AS total_item_revenue,
       (sum(profit_per_item) FILTER (counts_item))::DECIMAL(26, 2) AS total_item_profit
FROM pairs
GROUP BY ALL
