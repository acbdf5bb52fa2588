WITH calendar AS (
    SELECT location_id,
           unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM fct_orders
    WHERE location_id IS NOT NULL
    GROUP BY location_id
), daily AS (
    SELECT location_id, order_date, count(DISTINCT order_id) AS orders,
           ifnull(sum(order_total_revenue), 0)::DECIMAL(26, 2) AS revenue
    FROM calendar LEFT JOIN fct_orders USING (location_id, order_date)
    GROUP BY ALL
)
SELECT today.*,
       (sum(past.revenue) FILTER (past.order_date > today.order_date - 7))::DECIMAL(26, 2)
           AS revenue_7d,
       sum(past.revenue)::DECIMAL(26, 2) AS revenue_28d,
       max(past.revenue) FILTER (past.order_date = today.order_date - 7) AS revenue_week_before
FROM daily today
JOIN daily past ON past.location_id = today.location_id
    AND past.order_date BETWEEN today.order_date - 27 AND today.order_date
GROUP BY ALL
