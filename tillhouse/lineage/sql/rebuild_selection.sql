WITH RECURSIVE walks (full_table_name, hops, caused_by) AS (
    SELECT full_table_name, 0, full_table_name FROM freshness_gate WHERE decision = 'rebuild'
    UNION
    SELECT target_table, hops + 1, caused_by
    FROM walks JOIN table_lineage_edges ON source_table = full_table_name
    WHERE hops < (SELECT count(*) FROM lineage_tables)
)
SELECT DISTINCT ON (full_table_name) * FROM walks ORDER BY hops, caused_by
