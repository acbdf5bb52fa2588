-- For a prepaid amount of 250,000 in each currency.
WITH calendar AS (
    SELECT currency, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM monitoring_daily_spend
    WHERE currency IS NOT NULL
    GROUP BY currency
), drawn AS (
    SELECT date, currency, ifnull(sum(spend_net_cloud_services), 0) AS spend
    FROM calendar LEFT JOIN monitoring_daily_spend USING (currency, date)
    GROUP BY ALL
)
SELECT *, sum(spend) OVER so_far AS spend_to_date, 250000 - spend_to_date AS remaining_balance,
       if(avg(spend) OVER lately > 0, greatest(remaining_balance, 0) / avg(spend) OVER lately, NULL)
           AS days_left
FROM drawn
WINDOW so_far AS (PARTITION BY currency ORDER BY date),
       lately AS (PARTITION BY currency ORDER BY date ROWS 27 PRECEDING)
