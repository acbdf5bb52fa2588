SELECT product_id, date_trunc('month', order_date)::DATE AS month, count(*) AS units,
       sum(revenue_per_item)::DECIMAL(26, 2) AS revenue,
       sum(cost_per_item)::DECIMAL(26, 2) AS latest_cost,
       sum(cost_then)::DECIMAL(26, 2) AS historical_cost,
       sum(cost_per_item - cost_then)::DECIMAL(26, 2) AS cost_drift
FROM (
    SELECT *, ifnull((SELECT sum(supply_cost) FROM supply_cost_history h
                      WHERE h.product_id = item.product_id AND valid_from <= order_date
                        AND ifnull(valid_to, TIMESTAMP 'infinity') > order_date), 0) AS cost_then
    FROM fct_order_items item
    WHERE order_date IS NOT NULL
)
GROUP BY ALL
