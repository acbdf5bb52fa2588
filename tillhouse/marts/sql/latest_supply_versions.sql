SELECT DISTINCT ON (supply_id, product_id)
       supply_id, product_id, supply_name,
       (cents * 0.01)::DECIMAL(16, 2) AS supply_cost,
       is_perishable_supply
FROM raw_supplies AS versions (supply_id, supply_name, cents, is_perishable_supply, product_id)
ORDER BY loaded_at DESC, cents DESC NULLS LAST, supply_name DESC NULLS LAST,
         is_perishable_supply DESC NULLS LAST
