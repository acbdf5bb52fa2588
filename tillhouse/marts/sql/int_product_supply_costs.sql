SELECT product_id, sum(supply_cost)::DECIMAL(16, 2) AS total_supply_cost
FROM latest_supply_versions
GROUP BY ALL
