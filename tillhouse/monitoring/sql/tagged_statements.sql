-- The build tool's statements with the string members of their tags.
SELECT *,
       if(json_type(tag, '$.node_name') = 'VARCHAR', tag ->> 'node_name', NULL) AS node_name,
       if(json_type(tag, '$.node_resource_type') = 'VARCHAR', tag ->> 'node_resource_type', NULL)
           AS node_resource_type,
       if(json_type(tag, '$.materialized') = 'VARCHAR', tag ->> 'materialized', NULL)
           AS node_materialized,
       if(json_type(tag, '$.project_name') = 'VARCHAR', tag ->> 'project_name', NULL)
           AS project_name,
       if(json_type(tag, '$.run_id') = 'VARCHAR', tag ->> 'run_id', NULL) AS run_id
FROM (SELECT *, TRY_CAST(query_tag AS JSON) AS tag FROM distinct_statements)
WHERE json_extract_string(tag, '$.app') = 'transformer'
