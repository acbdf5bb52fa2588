WITH arrivals (source, arrived_on) AS (
    SELECT 'raw_orders', loaded_at::DATE FROM raw_orders
    UNION ALL SELECT 'raw_items', loaded_at::DATE FROM raw_items
    UNION ALL SELECT 'query_history', logged_at::DATE FROM query_history
), calendar AS (
    SELECT source, unnest(generate_series(min(arrived_on), (SELECT max(arrived_on) FROM arrivals),
                                          INTERVAL 1 DAY))::DATE AS load_date
    FROM arrivals
    GROUP BY source
), volumes AS (
    SELECT c.source, load_date, count(arrived_on) AS row_count
    FROM calendar c LEFT JOIN arrivals a ON a.source = c.source AND arrived_on = load_date
    GROUP BY ALL
)
SELECT *, CASE WHEN row_count = 0 AND usual_rows > 0 THEN 'missing'
               WHEN 2 * row_count < usual_rows THEN 'low'
               ELSE 'ok' END AS status
FROM (
    SELECT *, (SELECT list_avg(list(earlier.row_count ORDER BY earlier.load_date DESC)[:4])
               FROM volumes earlier
               WHERE earlier.source = v.source AND earlier.row_count > 0
                 AND earlier.load_date < v.load_date
                 AND (v.load_date - earlier.load_date) % 7 = 0) AS usual_rows
    FROM volumes v
)
