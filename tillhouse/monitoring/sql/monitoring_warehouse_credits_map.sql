SELECT *, credits_per_hour / 60 AS credits_per_minute, credits_per_hour / 3600 AS credits_per_second
FROM warehouse_sizes
