SELECT DISTINCT ON (query_id) * FROM query_history
