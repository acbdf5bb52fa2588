-- The relations of the sales mart, with their rows and their number of tests.
SELECT 'stg_customers' AS relation, 'BRONZE' AS layer, 'view' AS materialization,
       count(*) AS row_count, 0 AS tests_run
FROM stg_customers
UNION ALL SELECT 'stg_locations', 'BRONZE', 'view', count(*), 0 FROM stg_locations
UNION ALL SELECT 'stg_order_items', 'BRONZE', 'view', count(*), 0 FROM stg_order_items
UNION ALL SELECT 'stg_orders', 'BRONZE', 'view', count(*), 0 FROM stg_orders
UNION ALL SELECT 'stg_products', 'BRONZE', 'view', count(*), 0 FROM stg_products
UNION ALL SELECT 'stg_supplies', 'BRONZE', 'view', count(*), 0 FROM stg_supplies
UNION ALL SELECT 'int_product_supply_costs', 'SILVER', 'view', count(*), 0
          FROM int_product_supply_costs
UNION ALL SELECT 'dim_customers', 'SILVER', 'table', count(*), 2 FROM dim_customers
UNION ALL SELECT 'dim_locations', 'SILVER', 'table', count(*), 2 FROM dim_locations
UNION ALL SELECT 'dim_products', 'SILVER', 'table', count(*), 2 FROM dim_products
UNION ALL SELECT 'fct_order_items', 'SILVER', 'table', count(*), 3 FROM fct_order_items
UNION ALL SELECT 'fct_orders', 'SILVER', 'table', count(*), 2 FROM fct_orders
