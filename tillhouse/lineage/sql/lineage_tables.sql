SELECT DISTINCT unnest([source_table, target_table]) AS full_table_name FROM table_lineage_edges
