SELECT order_id, location_id, ordered_at, subtotal, tax_paid, order_total,
       (order_total - tax_paid - subtotal)::DECIMAL(16, 2) AS difference,
       if(difference IS NULL, 'undecided', 'mismatch') AS outcome
FROM stg_orders
WHERE difference IS DISTINCT FROM 0
