SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, product_type,
       sum(unit_price)::DECIMAL(26, 2) AS total_unit_price,
       avg(unit_price) AS avg_unit_price,
       sum(unit_supply_cost)::DECIMAL(26, 2) AS total_unit_supply_cost,
       avg(unit_supply_cost) AS avg_unit_supply_cost,
       sum(revenue_per_item)::DECIMAL(26, 2) AS total_revenue,
       avg(revenue_per_item) AS avg_revenue_per_item,
       sum(cost_per_item)::DECIMAL(26, 2) AS total_cost,
       avg(cost_per_item) AS avg_cost_per_item,
       sum(profit_per_item)::DECIMAL(26, 2) AS total_profit,
       avg(profit_per_item) AS avg_profit_per_item,
       avg(profit_margin_percent) AS avg_profit_margin
FROM (SELECT *, unnest(['DAY', 'WEEK', 'MONTH', 'QUARTER', 'YEAR']) AS grain FROM fct_order_items)
GROUP BY ALL
