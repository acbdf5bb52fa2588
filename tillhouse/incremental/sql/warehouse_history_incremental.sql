WITH observed AS (
    SELECT DISTINCT ON (run_no, warehouse_id, start_time) *
    FROM query_history
    JOIN (VALUES (1, TIMESTAMP '2025-05-01'), (2, TIMESTAMP '2025-06-01'),
                 (3, TIMESTAMP 'infinity')) AS runs (run_no, cut) ON logged_at < cut
    WHERE warehouse_id IS NOT NULL AND warehouse_size IS NOT NULL
    ORDER BY query_id DESC
), changed AS (
    SELECT * FROM observed
    WINDOW w AS (PARTITION BY run_no, warehouse_id ORDER BY start_time)
    QUALIFY warehouse_size IS DISTINCT FROM lag(warehouse_size) OVER w
         OR warehouse_name IS DISTINCT FROM lag(warehouse_name) OVER w
)
SELECT run_no, warehouse_id, warehouse_name, warehouse_size, start_time AS valid_from,
       lead(start_time) OVER (PARTITION BY run_no, warehouse_id ORDER BY start_time) AS valid_to,
       valid_to IS NULL AS is_current
FROM changed
