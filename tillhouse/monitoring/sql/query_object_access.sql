SELECT query_id, query_start_time, user_name, object_domain, full_object_name,
       list_contains(list(kind), 'direct') AS is_direct,
       list_contains(list(kind), 'base') AS is_base,
       list_contains(list(kind), 'modified') AS is_modified
FROM accessed_objects
GROUP BY ALL
