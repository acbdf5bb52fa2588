WITH numbered AS (
    SELECT *, 1 + (logged_at >= '2025-05-01')::INT + (logged_at >= '2025-06-01')::INT AS run_no
    FROM distinct_statements
)
SELECT query_id, start_time, end_time, user_name, warehouse_name, total_elapsed_time, query_text,
       run_no,
       ifnull(end_time <= (SELECT max(e.end_time) FROM numbered e WHERE e.run_no < n.run_no), false)
           AS is_late
FROM numbered n
