SELECT query_id, s.warehouse_id, start_time, h.warehouse_size AS size_in_force,
       total_elapsed_time / 3600000 * credits_per_hour AS estimated_credits
FROM distinct_statements s
LEFT JOIN monitoring_warehouse_history h ON h.warehouse_id = s.warehouse_id
    AND valid_from <= start_time AND start_time < ifnull(valid_to, TIMESTAMP 'infinity')
LEFT JOIN warehouse_sizes z
    ON z.warehouse_size = h.warehouse_size AND z.warehouse_type = s.warehouse_type
WHERE s.warehouse_id IS NOT NULL
