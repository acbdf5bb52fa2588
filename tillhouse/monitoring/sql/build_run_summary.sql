WITH runs AS (
    SELECT project_name, run_id, min(start_time) AS started_at, max(end_time) AS ended_at,
           count(*) AS statements, count(*) FILTER (execution_status = 'FAIL') AS failed_statements,
           list(node_name ORDER BY total_elapsed_time DESC, query_id)[1] AS slowest_node
    FROM tagged_statements
    WHERE project_name IS NOT NULL AND run_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT min(later.ended_at) FROM runs later
           WHERE later.project_name = run.project_name AND later.started_at > run.started_at
             AND later.failed_statements = 0 AND run.failed_statements > 0) AS recovered_at
FROM runs run
