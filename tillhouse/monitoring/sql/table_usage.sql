WITH touches AS (
    SELECT full_table_name, query_id, query_start_time, user_name,
           bool_or(kind = 'base') AND NOT bool_or(kind = 'modified') AS is_read,
           bool_or(kind = 'modified') AS is_write, bool_or(kind = 'direct') AS is_named
    FROM accessed_tables
    GROUP BY ALL
)
SELECT *,
       ifnull(last_read_at < (SELECT max(query_start_time) FROM access_history) - INTERVAL 30 DAY,
              true) AS is_unused
FROM (
    SELECT full_table_name, count(*) FILTER (is_read) AS reads,
           count(*) FILTER (is_read AND NOT is_named) AS reads_through_views,
           count(DISTINCT user_name) FILTER (is_read) AS readers,
           max(query_start_time) FILTER (is_read) AS last_read_at,
           max(query_start_time) FILTER (is_write) AS last_written_at
    FROM touches
    WHERE is_read OR is_write
    GROUP BY ALL
)
