SELECT * EXCLUDE (tens),
       if(tens < 0, '-$', '$') || format('{:,}.{:02d} K', abs(tens) // 100, abs(tens) % 100)
           AS total_sales_display
FROM (
    SELECT location_id, count(DISTINCT order_id) AS total_order_count,
           sum(subtotal)::DECIMAL(26, 2) AS total_sales, round(sum(subtotal) * 0.1)::BIGINT AS tens
    FROM stg_orders
    GROUP BY ALL
)
