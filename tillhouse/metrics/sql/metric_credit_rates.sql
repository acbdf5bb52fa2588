SELECT warehouse_type, avg(credits_per_hour) AS avg_credits_per_hour,
       avg(credits_per_minute) AS avg_credits_per_minute,
       avg(credits_per_second) AS avg_credits_per_second
FROM monitoring_warehouse_credits_map
GROUP BY ALL
