SELECT used.*,
       usage::DOUBLE * usage_rate::DOUBLE AS spend,
       usage_net_cloud_services::DOUBLE * usage_rate::DOUBLE AS spend_net_cloud_services,
       currency, usage_unit, usage_rate
FROM (
    SELECT start_time::DATE AS date, service, storage_type, warehouse_name, database_name,
           ifnull(sum(usage_amount), 0)::DECIMAL(28, 9) AS usage,
           (ifnull(sum(usage_amount), 0) + ifnull(sum(cloud_services_adjustment), 0))
               ::DECIMAL(28, 9) AS usage_net_cloud_services
    FROM distinct_readings
    GROUP BY ALL
) used
LEFT JOIN daily_rates USING (date, service)
