-- Every pair of tables with a path from one to the other. A table on a cycle reaches itself.
WITH RECURSIVE reach (upstream, downstream) AS (
    SELECT source_table, target_table FROM table_lineage_edges
    UNION
    SELECT upstream, target_table FROM reach JOIN table_lineage_edges ON source_table = downstream
)
SELECT * FROM reach
