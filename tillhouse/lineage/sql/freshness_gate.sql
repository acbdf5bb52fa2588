WITH written AS (
    SELECT full_table_name, max(query_start_time) AS written_at
    FROM accessed_tables
    WHERE kind = 'modified'
    GROUP BY ALL
)
SELECT *, CASE WHEN upstream_changed_at > built_at + INTERVAL 45 MINUTE THEN 'rebuild'
               WHEN upstream_changed_at > built_at THEN 'within_tolerance'
               ELSE 'unchanged' END AS decision
FROM (
    SELECT own.full_table_name, own.written_at AS built_at,
           max(up.written_at) AS upstream_changed_at
    FROM table_lineage_edges
    JOIN written own ON own.full_table_name = target_table
    LEFT JOIN written up ON up.full_table_name = source_table
    GROUP BY ALL
)
