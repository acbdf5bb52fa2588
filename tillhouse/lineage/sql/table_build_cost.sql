WITH shares AS (
    SELECT full_table_name, compute_cost / count(*) OVER (PARTITION BY query_id) AS part
    FROM accessed_tables JOIN cost_per_query USING (query_id)
    WHERE kind = 'modified'
), own AS (
    SELECT full_table_name, ifnull(sum(part), 0) AS own_cost
    FROM lineage_tables LEFT JOIN shares USING (full_table_name)
    GROUP BY ALL
)
SELECT own.full_table_name, max(own.own_cost) AS own_cost, count(upstream) AS upstream_tables,
       max(own.own_cost) + ifnull(sum(up.own_cost), 0) AS total_cost
FROM own
LEFT JOIN lineage_reach ON downstream = own.full_table_name AND upstream <> downstream
LEFT JOIN own up ON up.full_table_name = upstream
GROUP BY own.full_table_name
