SELECT customer_sk, known.customer_id, customer_name, count(*) AS total_orders,
       sum(order_total_revenue)::DECIMAL(26, 2) AS total_revenue,
       avg(order_total_revenue) AS avg_order_revenue,
       sum(item_count)::BIGINT AS total_items,
       sum(total_profit)::DECIMAL(26, 2) AS total_profit_sum,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fct_orders LEFT JOIN dim_customers known USING (customer_sk)
GROUP BY ALL
