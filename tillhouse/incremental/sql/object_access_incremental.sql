WITH entries AS (
    SELECT query_id, query_start_time, user_name, 'direct' AS access_kind,
           unnest(direct_objects) AS entry
    FROM access_history
    UNION ALL
    SELECT query_id, query_start_time, user_name, 'base', unnest(base_objects) FROM access_history
)
SELECT DISTINCT query_id, access_kind, entry.object_domain,
       entry.database_name || '.' || entry.schema_name || '.' || entry.object_name
           AS full_object_name,
       query_start_time, entries.user_name, ifnull(run_no, 3) AS run_no
FROM entries LEFT JOIN query_log_incremental USING (query_id)
WHERE entry.object_domain IS NOT NULL AND full_object_name IS NOT NULL
