WITH tested (relation, column_name) AS (
    VALUES ('stg_customers', 'customer_id'), ('stg_locations', 'location_id'),
           ('stg_order_items', 'order_item_id'), ('stg_orders', 'order_id'),
           ('stg_products', 'product_id'), ('stg_supplies', 'supply_uuid')
), keys (relation, value) AS (
    SELECT 'stg_customers', customer_id FROM stg_customers
    UNION ALL SELECT 'stg_locations', location_id FROM stg_locations
    UNION ALL SELECT 'stg_order_items', order_item_id FROM stg_order_items
    UNION ALL SELECT 'stg_orders', order_id FROM stg_orders
    UNION ALL SELECT 'stg_products', product_id FROM stg_products
    UNION ALL SELECT 'stg_supplies', supply_uuid FROM stg_supplies
), counted AS (
    SELECT * FROM tested
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY relation, value) AS n FROM keys)
        USING (relation)
), results (relation, column_name, test, rows_checked, failures, undecided) AS (
    SELECT relation, column_name, 'not_null', count(n), count(n) - count(value), 0::BIGINT
    FROM counted GROUP BY relation, column_name
    UNION ALL
    SELECT relation, column_name, 'unique', count(n), count(DISTINCT value) FILTER (n > 1), 0
    FROM counted GROUP BY relation, column_name
    UNION ALL
    SELECT 'stg_order_items', 'order_id', 'not_null', count(*), count(*) - count(order_id), 0
    FROM raw_items
    UNION ALL
    SELECT 'stg_order_items', 'order_id', 'relationships', count(*),
           count(order_id) FILTER (NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = i.order_id)),
           0
    FROM raw_items i
    UNION ALL
    SELECT 'stg_orders', 'order_total', 'expression', count(*),
           count(*) FILTER (subtotal + tax_paid <> order_total),
           count(*) - count(subtotal + tax_paid + order_total)
    FROM raw_orders
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
