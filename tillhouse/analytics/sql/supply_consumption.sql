SELECT date_trunc('month', order_date)::DATE AS month, supply_id, is_perishable_supply,
       count(*) AS units, count(DISTINCT product_id) AS products,
       ifnull(sum(supply_cost), 0)::DECIMAL(26, 2) AS cost
FROM fct_order_items JOIN latest_supply_versions USING (product_id)
GROUP BY ALL
