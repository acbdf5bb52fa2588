SELECT grain, date_trunc(grain, date)::DATE AS period_start, service, usage_unit, currency,
       sum(usage)::DECIMAL(28, 9) AS total_usage, avg(usage) AS avg_usage,
       sum(usage_net_cloud_services)::DECIMAL(28, 9) AS total_usage_net_cloud_services,
       avg(usage_net_cloud_services) AS avg_usage_net_cloud_services,
       sum(spend) AS total_spend, avg(spend) AS avg_spend,
       sum(spend_net_cloud_services) AS total_spend_net_cloud_services,
       avg(spend_net_cloud_services) AS avg_spend_net_cloud_services,
       avg(usage_rate) AS avg_usage_rate
FROM (SELECT *, unnest(['DAY', 'WEEK', 'MONTH', 'QUARTER', 'YEAR']) AS grain
      FROM monitoring_daily_spend)
GROUP BY ALL
