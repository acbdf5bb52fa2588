-- However the runs are cut, they end on the costs of a single pass over everything.
SELECT * FROM cost_per_query
