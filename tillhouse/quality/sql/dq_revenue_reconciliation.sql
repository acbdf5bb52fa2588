SELECT order_id, customer_id, location_id, order_date,
       order_total_revenue, order_subtotal, order_tax, calculated_revenue,
       (calculated_revenue - order_subtotal)::DECIMAL(26, 2) AS diff_to_subtotal,
       (calculated_revenue - order_total_revenue)::DECIMAL(26, 2) AS diff_to_total,
       (SELECT count(*) FROM raw_orders WHERE id = order_id) AS order_rows
FROM fct_orders
WHERE (calculated_revenue = order_subtotal) IS NOT TRUE
