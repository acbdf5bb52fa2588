SELECT location_id, ordered_at::DATE AS order_date, count(*) AS orders,
       ifnull(sum(subtotal), 0)::DECIMAL(26, 2) AS total_sales,
       ifnull(sum(tax_paid), 0)::DECIMAL(26, 2) AS total_tax,
       ifnull(sum(order_total), 0)::DECIMAL(26, 2) AS total_revenue
FROM orders_upsert
GROUP BY ALL
