-- For the proposal to count perishable supplies only.
WITH proposed AS (
    SELECT product_id, sum(supply_cost) AS cost
    FROM latest_supply_versions
    WHERE is_perishable_supply
    GROUP BY ALL
), rebuilt (relation, production_cost, proposed_cost) AS (
    SELECT 'int_product_supply_costs', sum(total_supply_cost), (SELECT sum(cost) FROM proposed)
    FROM int_product_supply_costs
    UNION ALL
    SELECT 'dim_products', sum(supply_cost), sum(cost)
    FROM dim_products LEFT JOIN proposed USING (product_id)
    UNION ALL
    SELECT 'fct_order_items', sum(cost_per_item), sum(cost)
    FROM fct_order_items LEFT JOIN proposed USING (product_id)
    UNION ALL
    SELECT 'fct_orders', (SELECT sum(total_supply_cost) FROM fct_orders), sum(cost)
    FROM fct_order_items JOIN stg_orders USING (order_id) LEFT JOIN proposed USING (product_id)
)
SELECT s.relation, if(r.relation IS NULL, 'deferred', 'built') AS action,
       if(s.relation = 'int_product_supply_costs', (SELECT count(*) FROM proposed), row_count)
           AS row_count,
       if(action = 'built', ifnull(production_cost, 0), NULL)::DECIMAL(26, 2) AS production_cost,
       if(action = 'built', ifnull(proposed_cost, 0), NULL)::DECIMAL(26, 2) AS proposed_cost
FROM sales_relations s LEFT JOIN rebuilt r ON r.relation = s.relation
