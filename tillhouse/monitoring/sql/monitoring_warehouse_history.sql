WITH observed AS (
    SELECT DISTINCT ON (warehouse_id, start_time) *
    FROM query_history
    WHERE warehouse_id IS NOT NULL AND warehouse_size IS NOT NULL
    ORDER BY query_id DESC
), changed AS (
    SELECT * FROM observed
    WINDOW w AS (PARTITION BY warehouse_id ORDER BY start_time)
    QUALIFY warehouse_size IS DISTINCT FROM lag(warehouse_size) OVER w
         OR warehouse_name IS DISTINCT FROM lag(warehouse_name) OVER w
)
SELECT warehouse_id, warehouse_name, warehouse_size, start_time AS valid_from,
       lead(start_time) OVER (PARTITION BY warehouse_id ORDER BY start_time) AS valid_to,
       valid_to IS NULL AS is_current
FROM changed
