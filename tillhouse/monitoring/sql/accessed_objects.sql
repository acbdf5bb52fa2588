-- One row per statement, object list and fully named object in that list.
SELECT DISTINCT query_id, query_start_time, user_name, kind, o.object_domain,
       o.database_name || '.' || o.schema_name || '.' || o.object_name AS full_object_name
FROM (
    SELECT *, 'base' AS kind, unnest(base_objects) AS o FROM access_history
    UNION ALL SELECT *, 'direct', unnest(direct_objects) FROM access_history
    UNION ALL SELECT *, 'modified', unnest(modified_objects) FROM access_history
)
WHERE full_object_name IS NOT NULL
