SELECT node_name, node_resource_type, node_materialized, project_name, start_time, end_time,
       warehouse_name, user_name, total_elapsed_time, bytes_scanned, credits_used_cloud_services,
       query_id
FROM tagged_statements
