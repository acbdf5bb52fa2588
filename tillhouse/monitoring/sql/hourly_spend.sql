WITH hours AS (
    SELECT service, unnest(generate_series(
               (SELECT date_trunc('hour', min(start_time)) FROM usage_metering),
               (SELECT max(start_time) FROM usage_metering), INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT service FROM usage_metering)
), used AS (
    SELECT hour_start, hours.service,
           ifnull(sum(usage_amount), 0)::DECIMAL(28, 9) AS usage,
           (ifnull(sum(usage_amount), 0) + ifnull(sum(cloud_services_adjustment), 0))
               ::DECIMAL(28, 9) AS usage_net_cloud_services
    FROM hours
    LEFT JOIN distinct_readings r
        ON r.service = hours.service AND date_trunc('hour', start_time) = hour_start
    GROUP BY ALL
)
SELECT used.*,
       usage::DOUBLE * usage_rate::DOUBLE AS spend,
       usage_net_cloud_services::DOUBLE * usage_rate::DOUBLE AS spend_net_cloud_services
FROM used LEFT JOIN daily_rates r ON r.service = used.service AND r.date = hour_start::DATE
