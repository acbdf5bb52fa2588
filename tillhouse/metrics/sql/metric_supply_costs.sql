SELECT sum(total_supply_cost)::DECIMAL(26, 2) AS total_supply_cost_sum,
       avg(total_supply_cost) AS avg_supply_cost
FROM int_product_supply_costs
