SELECT md5(ifnull(supply_id, '_null_') || '-' || ifnull(product_id, '_null_')) AS supply_uuid,
       supply_id, product_id, supply_name,
       (cents * 0.01)::DECIMAL(16, 2) AS supply_cost,
       is_perishable_supply
FROM raw_supplies AS staged (supply_id, supply_name, cents, is_perishable_supply, product_id)
