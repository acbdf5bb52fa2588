SELECT location_sk, date_trunc('month', order_date)::DATE AS month, location_name, tax_rate,
       count(*) AS total_orders,
       sum(order_total_revenue)::DECIMAL(26, 2) AS total_revenue,
       sum(order_tax)::DECIMAL(26, 2) AS total_tax,
       sum(calculated_revenue)::DECIMAL(26, 2) AS total_calculated_revenue,
       sum(total_profit)::DECIMAL(26, 2) AS total_profit_sum,
       avg(profit_margin_percent) AS avg_profit_margin,
       avg(avg_item_profit_margin_percent) AS avg_item_profit_margin,
       if(sum(calculated_revenue) > 0,
          100 * sum(total_profit)::DOUBLE / sum(calculated_revenue)::DOUBLE, 0)
           AS weighted_profit_margin
FROM fct_orders LEFT JOIN dim_locations USING (location_sk)
GROUP BY ALL
