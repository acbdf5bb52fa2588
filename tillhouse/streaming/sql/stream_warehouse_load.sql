SELECT date_trunc('hour', start_time) AS hour_start, warehouse_id, count(*) AS statements,
       count(*) FILTER (execution_status = 'FAIL') AS failed_statements,
       sum(total_elapsed_time)::BIGINT AS elapsed_ms, max(total_elapsed_time) AS max_elapsed_ms,
       ifnull(sum(bytes_scanned), 0)::BIGINT AS bytes_scanned
FROM distinct_statements
GROUP BY ALL
