WITH busy AS (
    SELECT warehouse_id, date,
           sum(greatest(epoch_us(span_end) - epoch_us(greatest(span_start, covered)), 0)) AS micros
    FROM (
        SELECT *, max(span_end) OVER (PARTITION BY warehouse_id, date ORDER BY span_start
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
        FROM daily_statement_spans
    )
    GROUP BY ALL
), metered AS (
    SELECT warehouse_id, start_time::DATE AS date, usage_amount,
           NOT EXISTS (SELECT 1 FROM daily_statement_spans s
                       WHERE s.warehouse_id = r.warehouse_id
                         AND span_end > date_trunc('hour', r.start_time)
                         AND span_start < date_trunc('hour', r.start_time) + INTERVAL 1 HOUR)
               AS idle
    FROM distinct_readings r
    WHERE service = 'Compute' AND warehouse_id IS NOT NULL
)
SELECT warehouse_id, date,
       ifnull(sum(usage_amount), 0)::DECIMAL(28, 9) AS metered_credits,
       ifnull(sum(usage_amount) FILTER (idle), 0)::DECIMAL(28, 9) AS idle_credits,
       ifnull(max(micros), 0) / 1000000 AS busy_seconds
FROM metered LEFT JOIN busy USING (warehouse_id, date)
GROUP BY ALL
