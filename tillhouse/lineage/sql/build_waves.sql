WITH RECURSIVE blocked AS (
    SELECT DISTINCT downstream FROM lineage_reach
    WHERE upstream IN (SELECT upstream FROM lineage_reach WHERE upstream = downstream)
), chains (name, hops) AS (
    SELECT full_table_name, 0 FROM lineage_tables ANTI JOIN blocked ON downstream = full_table_name
    UNION
    SELECT target_table, hops + 1
    FROM chains
    JOIN table_lineage_edges ON source_table = name
    ANTI JOIN blocked ON downstream = target_table
)
SELECT full_table_name,
       (SELECT count(*) FROM table_lineage_edges WHERE target_table = full_table_name)
           AS direct_sources,
       (SELECT max(hops) FROM chains WHERE name = full_table_name) AS wave,
       full_table_name IN (SELECT downstream FROM blocked) AS blocked_by_cycle
FROM lineage_tables
