SELECT grain, date_trunc(grain, opened_date)::DATE AS period_start, avg(tax_rate) AS avg_tax_rate
FROM (SELECT *, unnest(['DAY', 'WEEK', 'MONTH', 'QUARTER', 'YEAR']) AS grain FROM dim_locations)
GROUP BY ALL
