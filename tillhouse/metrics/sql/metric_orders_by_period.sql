SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, count(*) AS total_orders,
       sum(order_total_revenue)::DECIMAL(26, 2) AS total_revenue,
       avg(order_total_revenue) AS avg_order_revenue,
       sum(order_subtotal)::DECIMAL(26, 2) AS total_subtotal, avg(order_subtotal) AS avg_subtotal,
       sum(order_tax)::DECIMAL(26, 2) AS total_tax, avg(order_tax) AS avg_tax,
       sum(item_count)::BIGINT AS total_items, avg(item_count) AS avg_items_per_order,
       sum(calculated_revenue)::DECIMAL(26, 2) AS total_calculated_revenue,
       avg(calculated_revenue) AS avg_calculated_revenue,
       sum(total_supply_cost)::DECIMAL(26, 2) AS total_supply_cost_sum,
       avg(total_supply_cost) AS avg_supply_cost,
       sum(total_profit)::DECIMAL(26, 2) AS total_profit_sum, avg(total_profit) AS avg_profit,
       avg(profit_margin_percent) AS avg_profit_margin,
       avg(avg_item_profit_margin_percent) AS avg_item_profit_margin
FROM (SELECT *, unnest(['DAY', 'WEEK', 'MONTH', 'QUARTER', 'YEAR']) AS grain FROM fct_orders)
GROUP BY ALL
