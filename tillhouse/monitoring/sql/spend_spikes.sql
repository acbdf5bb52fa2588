-- For spend that is over one and a half times the highest of the 14 days before.
WITH lines AS (
    SELECT date, service, storage_type, warehouse_name, database_name, currency,
           spend_net_cloud_services AS spend,
           [service, storage_type, warehouse_name, database_name, currency] AS line
    FROM monitoring_daily_spend
    WHERE spend IS NOT NULL
)
SELECT *, spend - recent_high AS excess
FROM (
    SELECT today.* EXCLUDE (line),
           greatest(max(earlier.spend) FILTER (today.date - earlier.date <= 14), 0) AS recent_high
    FROM lines today
    JOIN lines earlier ON earlier.line IS NOT DISTINCT FROM today.line AND earlier.date < today.date
    GROUP BY ALL
    HAVING max(today.date - earlier.date) >= 14
)
WHERE spend > 1.5 * recent_high
