WITH first_states AS (
    SELECT DISTINCT ON (id) *
    FROM raw_orders
    ORDER BY loaded_at, order_total NULLS FIRST, subtotal NULLS FIRST, tax_paid NULLS FIRST,
             ordered_at NULLS FIRST, customer NULLS FIRST, store_id NULLS FIRST
)
SELECT id AS order_id, f.loaded_at AS first_loaded_at, w.loaded_at AS last_loaded_at,
       concat_ws(',', if(f.order_total IS DISTINCT FROM w.order_total, 'order_total', NULL),
                      if(f.subtotal IS DISTINCT FROM w.subtotal, 'subtotal', NULL),
                      if(f.tax_paid IS DISTINCT FROM w.tax_paid, 'tax_paid', NULL),
                      if(f.ordered_at IS DISTINCT FROM w.ordered_at, 'ordered_at', NULL),
                      if(f.customer IS DISTINCT FROM w.customer, 'customer_id', NULL),
                      if(f.store_id IS DISTINCT FROM w.store_id, 'location_id', NULL))
           AS changed_columns,
       ((w.order_total - f.order_total) * 0.01)::DECIMAL(26, 2) AS total_change
FROM first_states f JOIN winning_orders w USING (id)
WHERE changed_columns <> ''
