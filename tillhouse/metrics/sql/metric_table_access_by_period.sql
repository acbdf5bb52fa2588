SELECT access, grain,
       date_trunc(replace(grain, 'raw', 'microsecond'), query_start_time) AS period_start,
       count(DISTINCT _unique_id) AS count_unique_id
FROM (SELECT *, unnest(['raw', 'MINUTE', 'HOUR', 'DAY', 'WEEK', 'MONTH']) AS grain
      FROM (SELECT 'base' AS access, * FROM monitoring_base_table_access
            UNION ALL SELECT 'direct', * FROM monitoring_direct_table_access))
GROUP BY ALL
