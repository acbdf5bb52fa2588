SELECT loaded_at::DATE AS load_date, outcome, count(*) AS row_count
FROM (
    SELECT loaded_at,
           CASE WHEN id IS NULL THEN 'null_id'
                WHEN subtotal IS NULL OR tax_paid IS NULL OR order_total IS NULL THEN 'null_amount'
                WHEN subtotal + tax_paid <> order_total THEN 'total_mismatch'
                WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM raw_stores)
                    THEN 'unknown_store'
                WHEN customer IS NOT NULL AND customer NOT IN (SELECT id FROM raw_customers)
                    THEN 'unknown_customer'
                ELSE 'valid' END AS outcome
    FROM raw_orders
)
GROUP BY ALL
