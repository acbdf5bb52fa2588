WITH calendar AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT rate_date AS d FROM rate_sheet UNION SELECT start_time::DATE FROM usage_metering)
)
SELECT DISTINCT ON (date, service)
       date, service, usage_rate, usage_unit, currency, rate_date < date AS is_carried
FROM calendar JOIN rate_sheet ON rate_date <= date AND usage_rate IS NOT NULL
ORDER BY rate_date DESC, published_at DESC
