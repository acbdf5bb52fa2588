WITH moments AS (
    SELECT m.warehouse_id, m.date, m.moment, count(*) AS statements,
           count(*) FILTER (span_start <= moment AND moment < span_end) AS running
    FROM (SELECT DISTINCT warehouse_id, date, span_start AS moment FROM daily_statement_spans) m
    JOIN daily_statement_spans USING (warehouse_id, date)
    GROUP BY ALL
)
SELECT DISTINCT ON (warehouse_id, date)
       warehouse_id, date, statements, running AS peak_concurrency, moment AS peak_at
FROM moments
ORDER BY running DESC, moment
