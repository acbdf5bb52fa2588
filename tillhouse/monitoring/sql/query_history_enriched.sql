SELECT query_id, s.start_time, s.user_name, s.warehouse_name,
       t.start_time IS NOT NULL AS is_tool_query, project_name, node_name, compute_cost,
       ifnull(s.credits_used_cloud_services::DOUBLE * usage_rate::DOUBLE, 0) AS cloud_services_cost,
       compute_cost + cloud_services_cost AS query_cost,
       (SELECT count(*) FROM monitoring_base_table_access a WHERE a.query_id = s.query_id)
           AS tables_read
FROM distinct_statements s
JOIN cost_per_query USING (query_id)
LEFT JOIN monitoring_tool_queries t USING (query_id)
LEFT JOIN daily_rates ON service = 'Cloud Services' AND date = s.start_time::DATE
