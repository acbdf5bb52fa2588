SELECT s.full_table_name AS source_table, t.full_table_name AS target_table,
       count(DISTINCT query_id) AS statements,
       min(s.query_start_time) AS first_seen, max(s.query_start_time) AS last_seen
FROM accessed_tables s JOIN accessed_tables t USING (query_id)
WHERE s.kind = 'base' AND t.kind = 'modified' AND s.full_table_name <> t.full_table_name
GROUP BY ALL
