SELECT relation, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'stg_orders' AS relation, order_id AS key_value, to_json(r) AS whole_row
    FROM stg_orders r
    UNION ALL SELECT 'stg_order_items', order_item_id, to_json(r) FROM stg_order_items r
    UNION ALL SELECT 'fct_orders', order_id, to_json(r) FROM fct_orders r
    UNION ALL SELECT 'fct_order_items', order_item_id, to_json(r) FROM fct_order_items r
)
GROUP BY ALL
HAVING key_value IS NULL OR count(*) > 1
