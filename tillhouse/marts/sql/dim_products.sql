SELECT md5(ifnull(product_id, '_null_')) AS product_sk,
       * EXCLUDE (total_supply_cost),
       ifnull(total_supply_cost, 0)::DECIMAL(16, 2) AS supply_cost,
       (product_price - supply_cost)::DECIMAL(16, 2) AS profit_per_unit,
       if(product_price > 0, 100 * profit_per_unit::DOUBLE / product_price::DOUBLE, 0)
           AS profit_margin_percent
FROM stg_products LEFT JOIN int_product_supply_costs USING (product_id)
