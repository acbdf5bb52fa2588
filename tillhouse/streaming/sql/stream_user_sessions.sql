SELECT user_name, min(start_time) AS first_start, max(start_time) AS last_start,
       count(*) AS statements, sum(total_elapsed_time)::BIGINT AS elapsed_ms
FROM (
    SELECT *, count(*) FILTER (start_time > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_name ORDER BY start_time) AS session_no
    FROM (SELECT *, lag(start_time) OVER (PARTITION BY user_name ORDER BY start_time) AS previous
          FROM distinct_statements
          WHERE user_name IS NOT NULL)
)
GROUP BY user_name, session_no
