WITH metered AS (
    SELECT warehouse_id, date_trunc('hour', start_time) AS hour_start,
           ifnull(sum(usage_amount), 0)::DOUBLE AS credits
    FROM distinct_readings
    WHERE service = 'Compute'
    GROUP BY ALL
), shared AS (
    SELECT query_id, hour_start,
           epoch_us(least(end_time, hour_start + INTERVAL 1 HOUR))
               - epoch_us(greatest(start_time, hour_start)) AS ran,
           credits * ran / sum(ran) OVER (PARTITION BY m.warehouse_id, hour_start) AS part
    FROM distinct_statements s
    JOIN metered m ON m.warehouse_id = s.warehouse_id
        AND end_time > hour_start AND start_time < hour_start + INTERVAL 1 HOUR
    WHERE end_time > start_time
)
SELECT query_id, warehouse_id, start_time,
       ifnull(sum(part), 0) AS compute_credits,
       ifnull(sum(part * usage_rate::DOUBLE), 0) AS compute_cost
FROM distinct_statements
LEFT JOIN shared USING (query_id)
LEFT JOIN daily_rates ON service = 'Compute' AND date = hour_start::DATE
GROUP BY ALL
