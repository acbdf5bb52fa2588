SELECT warehouse_id, warehouse_name, warehouse_size, valid_from,
       lag(warehouse_size) OVER w AS previous_size, row_number() OVER w - 1 AS earlier_periods
FROM monitoring_warehouse_history
WINDOW w AS (PARTITION BY warehouse_id ORDER BY valid_from)
QUALIFY is_current
