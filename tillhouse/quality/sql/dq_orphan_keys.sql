WITH facts AS (
    SELECT 'fct_order_items' AS relation, * FROM fct_order_items
    UNION ALL BY NAME
    SELECT 'fct_orders' AS relation, * FROM fct_orders
)
SELECT relation, column_name, missing_id, count(*) AS row_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (
    SELECT *, 'customer_id' AS column_name, customer_id AS missing_id
    FROM facts WHERE customer_sk IS NULL
    UNION ALL SELECT *, 'location_id', location_id FROM facts WHERE location_sk IS NULL
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
