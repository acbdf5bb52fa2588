SELECT * REPLACE ((subtotal * 0.01)::DECIMAL(16, 2) AS subtotal,
                  (tax_paid * 0.01)::DECIMAL(16, 2) AS tax_paid,
                  (order_total * 0.01)::DECIMAL(16, 2) AS order_total)
FROM winning_orders AS current_rows (order_id, location_id, customer_id)
