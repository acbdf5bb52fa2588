-- The part of each statement that falls on each day on which it runs.
SELECT warehouse_id, midnight::DATE AS date,
       greatest(start_time, midnight) AS span_start,
       least(end_time, midnight + INTERVAL 1 DAY) AS span_end
FROM (
    SELECT *, unnest(range(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS midnight
    FROM distinct_statements
    WHERE warehouse_id IS NOT NULL AND end_time > start_time
)
