SELECT *, 0 AS tests_failed FROM sales_relations
UNION ALL
SELECT relation, 'GOLD', 'view', row_count, 0, 0
FROM (
    SELECT 'monitoring_daily_spend' AS relation, count(*) AS row_count FROM monitoring_daily_spend
    UNION ALL SELECT 'monitoring_tool_queries', count(*) FROM monitoring_tool_queries
    UNION ALL SELECT 'monitoring_base_table_access', count(*) FROM monitoring_base_table_access
    UNION ALL SELECT 'monitoring_direct_table_access', count(*) FROM monitoring_direct_table_access
    UNION ALL SELECT 'monitoring_warehouse_credits_map', count(*)
              FROM monitoring_warehouse_credits_map
    UNION ALL SELECT 'monitoring_warehouse_history', count(*) FROM monitoring_warehouse_history
)
