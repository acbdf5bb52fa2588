SELECT time_column, grain,
       date_trunc(replace(grain, 'raw', 'microsecond'),
                  if(time_column = 'start_time', start_time, end_time)) AS period_start,
       node_resource_type,
       sum(total_elapsed_time)::BIGINT AS total_elapsed_time_sum,
       avg(total_elapsed_time) AS avg_elapsed_time,
       sum(bytes_scanned)::BIGINT AS total_bytes_scanned, avg(bytes_scanned) AS avg_bytes_scanned,
       sum(credits_used_cloud_services)::DECIMAL(28, 9) AS total_credits_used_cloud_services,
       avg(credits_used_cloud_services) AS avg_credits_used_cloud_services
FROM (SELECT *, unnest(['raw', 'MINUTE', 'HOUR', 'DAY', 'WEEK', 'MONTH']) AS grain
      FROM (SELECT *, unnest(['start_time', 'end_time']) AS time_column
            FROM monitoring_tool_queries))
GROUP BY ALL
