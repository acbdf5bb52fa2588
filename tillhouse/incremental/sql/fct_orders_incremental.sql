SELECT * EXCLUDE (item_margin),
       if(calculated_revenue > 0, 100 * total_profit::DOUBLE / calculated_revenue::DOUBLE, 0)
           AS profit_margin_percent,
       item_margin AS avg_item_profit_margin_percent
FROM (
    SELECT customer_sk, location_sk, order_id, customer_id, location_id, order_date,
           order_total_revenue, order_subtotal, order_tax,
           count(*) AS item_count,
           sum(revenue_per_item)::DECIMAL(26, 2) AS calculated_revenue,
           sum(cost_per_item)::DECIMAL(26, 2) AS total_supply_cost,
           sum(profit_per_item)::DECIMAL(26, 2) AS total_profit,
           avg(profit_margin_percent) AS item_margin
    FROM fct_order_items_incremental
    JOIN (SELECT order_id, order_total, subtotal, tax_paid FROM orders_upsert)
        AS amounts (order_id, order_total_revenue, order_subtotal, order_tax) USING (order_id)
    GROUP BY ALL
)
