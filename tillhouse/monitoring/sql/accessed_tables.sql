-- One row per statement, object list and table in that list.
SELECT query_id, query_start_time, user_name, kind, full_object_name AS full_table_name
FROM accessed_objects
WHERE object_domain = 'Table'
