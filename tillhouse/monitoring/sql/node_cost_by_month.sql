SELECT *, compute_cost / nullif(sum(compute_cost) OVER (PARTITION BY month, project_name), 0)
              AS project_share
FROM (
    SELECT date_trunc('month', t.start_time)::DATE AS month, project_name, node_name,
           count(*) AS statements, sum(total_elapsed_time)::BIGINT AS elapsed_ms,
           sum(compute_cost) AS compute_cost
    FROM monitoring_tool_queries t JOIN cost_per_query USING (query_id)
    GROUP BY ALL
)
