WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_sk))::DATE
                  AS cohort_month
    FROM fct_orders
    WHERE customer_sk IS NOT NULL AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_sk) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_sk) AS active_customers, cohort_size,
       count(DISTINCT customer_sk) / cohort_size AS retention,
       ifnull(sum(total_profit), 0)::DECIMAL(26, 2) AS profit
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
