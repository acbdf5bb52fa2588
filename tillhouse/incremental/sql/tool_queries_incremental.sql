SELECT tool.*, run_no
FROM monitoring_tool_queries tool JOIN query_log_incremental USING (query_id)
