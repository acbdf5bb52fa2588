SELECT query_start_time, user_name, full_table_name, query_id,
       md5(length(query_id) || ':' || query_id || full_table_name) AS _unique_id
FROM accessed_tables
WHERE kind = 'base'
