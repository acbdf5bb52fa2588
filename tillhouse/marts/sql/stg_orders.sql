SELECT * EXCLUDE (ordered_at, loaded_at),
       (subtotal_cents * 0.01)::DECIMAL(16, 2) AS subtotal,
       (tax_paid_cents * 0.01)::DECIMAL(16, 2) AS tax_paid,
       (order_total_cents * 0.01)::DECIMAL(16, 2) AS order_total,
       ordered_at::DATE AS ordered_at
FROM raw_orders
    AS staged (order_id, location_id, customer_id,
               subtotal_cents, tax_paid_cents, order_total_cents)
