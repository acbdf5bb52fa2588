-- The raw row that holds for each order id.
SELECT DISTINCT ON (id) *
FROM raw_orders
WHERE id IS NOT NULL
ORDER BY loaded_at DESC, order_total DESC NULLS LAST, subtotal DESC NULLS LAST,
         tax_paid DESC NULLS LAST, ordered_at DESC NULLS LAST, customer DESC NULLS LAST,
         store_id DESC NULLS LAST
