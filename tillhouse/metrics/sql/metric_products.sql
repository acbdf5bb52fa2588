SELECT product_type, is_food_item, is_drink_item,
       sum(product_price)::DECIMAL(26, 2) AS total_product_price,
       avg(product_price) AS avg_product_price,
       sum(supply_cost)::DECIMAL(26, 2) AS total_supply_cost,
       avg(supply_cost) AS avg_supply_cost,
       sum(profit_per_unit)::DECIMAL(26, 2) AS total_profit_per_unit,
       avg(profit_per_unit) AS avg_profit_per_unit,
       avg(profit_margin_percent) AS avg_profit_margin
FROM dim_products
GROUP BY ALL
